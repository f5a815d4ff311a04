"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

Each word's tree holds, per position, the rank of the pair that starts there.  The root yields the
leftmost pair of lowest rank; merging it changes three leaves, whose paths to the root are updated
in logarithmic time.  This repeats until no pair can merge.  Trees of one size are kept in one
array, so NumPy advances many words at a time.

The tokenizer file's own normalizer and split pattern cut a text into words.  Results equal the
tokenizers library's: a null text is the empty one and has no ids, and special tokens written out
in a text become their ids.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starmart.llm.texts import free_memory, id_and_text, slices
from starmart.llm.word_ids import PLAIN_WORD, WordCache, joined_ids, shipped

NONE = np.iinfo(np.int64).max
# Tree nodes of the words merged together.
MAX_NODES = 1_000_000
# Text and distinct words held by a worker, which keeps the words between tasks.
ENCODED_BYTES, KEPT_WORDS = 1_500_000, 500_000


class PairRanks:
    """Rank and merged id of a pair of ids, in a hash table that is probed for many pairs at once."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self.mask = (1 << max(4, (4 * len(merges)).bit_length())) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.ranks = np.full(self.mask + 1, -1, np.int64)
        self.merged = np.zeros(self.mask + 1, np.int64)
        for rank, (left, right, merged) in enumerate(merges):
            key = (left << 32) | right
            slot = self._slot(np.array([key]))[0]
            while self.keys[slot] not in (-1, key):
                slot = (slot + 1) & self.mask
            if self.keys[slot] == -1:
                self.keys[slot], self.ranks[slot], self.merged[slot] = key, rank, merged

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = (keys ^ (keys >> 32) * 0x9E3779B1) * 0x2545F491
        return (mixed ^ (mixed >> 21)) & self.mask

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Slot of each pair, or -1 where the pair never merges."""
        keys = (left << 32) | right
        slots = self._slot(keys)
        held = self.keys[slots]
        open_ = np.flatnonzero((held != keys) & (held != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            held[open_] = self.keys[slots[open_]]
            open_ = open_[(held[open_] != keys[open_]) & (held[open_] != -1)]
        return np.where(held == keys, slots, -1)


def merge_words(symbols: np.ndarray, lengths: np.ndarray, pairs: PairRanks
                ) -> tuple[np.ndarray, np.ndarray]:
    """Merge every word's symbols to the end; ``symbols`` holds all words in a row.

    Returns the remaining symbols in a row and their number per word.
    """
    starts = np.cumsum(lengths) - lengths
    alive = np.ones(len(symbols), bool)
    out = symbols.astype(np.int64)
    widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
    for width in np.unique(widths[lengths > 1]):
        of_width = np.flatnonzero((widths == width) & (lengths > 1))
        step = max(1, MAX_NODES // (2 * int(width)))
        for i in range(0, len(of_width), step):
            _merge_trees(out, alive, starts[of_width[i:i + step]], lengths[of_width[i:i + step]],
                         int(width), pairs)
    kept = np.concatenate([[0], np.cumsum(alive)])
    return out[alive], kept[starts + lengths] - kept[starts]


def _merge_trees(out: np.ndarray, alive: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                 width: int, pairs: PairRanks) -> None:
    """Merge words of up to ``width`` symbols in place; row w of each array belongs to word w."""
    count, positions = len(starts), np.arange(width)
    inside = positions < lengths[:, None]
    symbols = np.full((count, width + 1), -1, np.int64)
    symbols[:, :-1][inside] = out[(starts[:, None] + positions)[inside]]
    # Slot `width` stands for "no neighbour" on either side.
    after = np.where(positions + 1 < lengths[:, None], positions + 1, width)
    before = np.concatenate([np.full((count, 1), width), np.tile(positions, (count, 1))], axis=1)

    def leaf(word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank and position of the pair that starts at ``at``, as one comparable number."""
        follower = after[word, np.minimum(at, width - 1)]
        value = np.full(len(at), NONE)
        real = np.flatnonzero((at < width) & (follower < width))
        slots = pairs.find(symbols[word[real], at[real]], symbols[word[real], follower[real]])
        hit = slots >= 0
        value[real[hit]] = pairs.ranks[slots[hit]] * width + at[real[hit]]
        return value

    tree = np.full((count, 2 * width), NONE)
    word, at = np.nonzero(inside)
    tree[word, width + at] = leaf(word, at)
    level = width
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2],
                                               tree[:, level + 1:2 * level:2])
        level //= 2

    active = np.flatnonzero(tree[:, 1] != NONE)
    while len(active):
        at = tree[active, 1] % width
        gone = after[active, at]
        slots = pairs.find(symbols[active, at], symbols[active, gone])
        symbols[active, at] = pairs.merged[slots]
        symbols[active, gone] = -1
        following = after[active, gone]
        after[active, at] = following
        before[active, following] = at
        previous = before[active, at]
        changed = np.stack([at, np.where(previous < width, previous, at), gone])
        tree[active, width + at] = leaf(active, at)
        tree[active, width + changed[1]] = leaf(active, changed[1])
        tree[active, width + gone] = NONE
        nodes = (changed + width) >> 1
        while nodes[0, 0]:
            tree[active, nodes] = np.minimum(tree[active, 2 * nodes], tree[active, 2 * nodes + 1])
            nodes >>= 1
        active = active[tree[active, 1] != NONE]
    word, at = np.nonzero(inside)
    out[starts[word] + at] = symbols[word, at]
    alive[starts[word] + at] = symbols[word, at] >= 0


class SegmentTreeBpe:
    """Encoder and decoder for a tokenizer file with a byte-level BPE model."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, self.library = spec["model"], Tokenizer.from_str(tokenizer_json)
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.pairs = PairRanks([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges])
        chars = byte_characters()
        self.inner = np.array([vocab[c] for c in chars], np.int64)
        self.last = np.array([vocab[c + suffix] for c in chars], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        tokens = dict(map(reversed, vocab.items())) | dict(map(reversed, self.special.items()))
        self.tokens = pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)])
        self.joined_by_space = spec["decoder"] is None
        self.cache = WordCache(self.encode_words, KEPT_WORDS)

    def split(self, word: str) -> list[str | int]:
        """A piece between white space as parts to merge, or ids where it names special tokens."""
        if plain := PLAIN_WORD.fullmatch(word):
            return [part for part in (plain[1].lower(), plain[2]) if part]
        parts: list[str | int] = []
        end = 0
        for found in [*self.special_pattern.finditer(word), None]:
            text = word[end:found.start() if found else len(word)]
            if text:
                if self.library.normalizer:
                    text = self.library.normalizer.normalize_str(text)
                cut = self.library.pre_tokenizer.pre_tokenize_str(text)
                parts += [text[a:b] for a, b in _whole_spans(cut)]
            if found:
                parts.append(self.special[found[0]])
                end = found.end()
        return parts

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words`` in a row, and the number of ids of each."""
        split = [self.split(w) for w in words]
        distinct = list(dict.fromkeys(p for parts in split for p in parts if isinstance(p, str)))
        raw = [p.encode() for p in distinct]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(lengths)
        symbols[ends - 1] = self.last[data[ends - 1]]
        merged, counts = merge_words(symbols, lengths, self.pairs)
        merged, ends = merged.tolist(), np.cumsum(counts).tolist()
        ids: dict[str | int, list[int]] = {i: [i] for i in self.special.values()}
        ids.update(zip(distinct, (merged[a:b] for a, b in zip([0, *ends], ends))))
        return joined_ids([[i for part in parts for i in ids[part]] for parts in split])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's start among them, with the end as the last."""
        return self.cache.encode(texts)

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """Text of each run of ids, special tokens included."""
        if self.joined_by_space:
            tokens = self.tokens.take(pa.array(ids))
            lists = pa.LargeListArray.from_arrays(pa.array(starts, pa.int64()), tokens)
            return pc.binary_join(lists, " ")
        runs = [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])]
        return pa.array(self.library.decode_batch(runs, skip_special_tokens=False), pa.string())


def _whole_spans(cut: list[tuple[str, tuple[int, int]]]) -> list[tuple[int, int]]:
    return [span for _, span in cut]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next one from U+0100."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


@functools.lru_cache(maxsize=2)
def _encoder(digest: str, load) -> SegmentTreeBpe:
    return SegmentTreeBpe(load.value)


class _Shipped:
    """A broadcast file that compares by its digest, so a worker builds its encoder once."""

    def __init__(self, file):
        self.file, self.digest = file, hashlib.sha256(file.value.encode()).hexdigest()

    @property
    def value(self) -> str:
        return self.file.value

    def __hash__(self) -> int:
        return hash(self.digest)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, _Shipped) and other.digest == self.digest


def encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and the text's token ids ``ids`` for every document.

    ``tokenizer`` is the path of a tokenizer file.  Null and empty texts have no ids; repeated
    rows are encoded each.  Other columns of ``docs`` are ignored.
    """
    file = _Shipped(shipped(docs.sparkSession, tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(file.digest, file)
        for batch in batches:
            free_memory()
            for part in slices(batch, ENCODED_BYTES):
                ids, starts = bpe.encode(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()),
                                                 pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])
        bpe.cache.clear()  # the worker may go on with another stage
        free_memory()

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text, decode its ids, and return digests of both per document.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers, ``decoded_sha256``
    the decoded text in UTF-8.  An empty or null text has no ids and decodes to the empty text.
    """
    file = _Shipped(shipped(docs.sparkSession, tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(file.digest, file)
        for batch in batches:
            for part in slices(batch, ENCODED_BYTES):
                ids, starts = bpe.encode(part.column("text"))
                decoded = bpe.decode(ids, starts)
                raw = memoryview(ids.astype("<u4")).cast("B")
                ends = starts.tolist()
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(starts)),
                    pa.array([hashlib.sha256(raw[4 * a:4 * b]).hexdigest()
                              for a, b in zip(ends, ends[1:])], pa.string()),
                    pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in decoded],
                             pa.string()),
                ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return id_and_text(docs).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
