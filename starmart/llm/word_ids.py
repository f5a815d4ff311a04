"""Token ids of whole texts from ids of their distinct words.

For tokenizers that ignore letter case and drop white space, the pieces between ASCII white space
are independent of each other, so a text's ids are its pieces' ids in a row.  A worker encodes each
distinct piece once and looks the rest up, which matters as words repeat far more often than texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from starmart.llm.texts import parted_words, ranges, segment_sums

# Letters that normalization leaves alone but for their case, then common punctuation.  A word of
# this form splits into exactly these two parts, neither of which needs the full split pattern.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")

# Distinct words a worker keeps before it starts afresh.
CACHED_WORDS = 1_000_000
# Words that the library encodes as one line.
LINE_WORDS = 1_000

# Joins the hashes of a word and of the mark at its end.
MARKED = np.uint64(0x9E3779B97F4A7C15)

# Encodes distinct words: their ids in a row, and the number of ids of each.
WordsToIds = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shipped(spark: SparkSession, path: str):
    """Broadcast the tokenizer file, a few megabytes, so executors need no copy of their own."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def joined_ids(parts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one array with their lengths."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    flat = np.fromiter(chain.from_iterable(parts), np.uint32, int(lengths.sum()))
    return flat, lengths


class WordCache:
    """Encodes texts piece by piece, each distinct piece once."""

    def __init__(self, encode_words: WordsToIds, max_words: int = CACHED_WORDS):
        self.encode_words = encode_words
        self.max_words = max_words
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.lengths = np.zeros(1 << 16, np.int64)
        self.used = 0

    def _add(self, words: list[str]) -> None:
        flat, lengths = self.encode_words(words)
        first, end = len(self.index), self.used + len(flat)
        self.index.update(zip(words, range(first, first + len(words))))
        self.ids = _with_room(self.ids, end)
        self.starts = _with_room(self.starts, len(self.index))
        self.lengths = _with_room(self.lengths, len(self.index))
        self.ids[self.used:end] = flat
        self.lengths[first:len(self.index)] = lengths
        self.starts[first:len(self.index)] = self.used + np.cumsum(lengths) - lengths
        self.used = end

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's start among them, with the end as the last."""
        at, text_starts, _ = self.places(texts)
        return self.ids_of(at, text_starts)

    def places(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each piece's place in this cache, where texts begin, and which pieces are marks parted from a word."""
        # Special tokens are the one thing in which case matters.
        lowered = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        words, text_starts, marks = parted_words(lowered)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.index) + len(distinct) > self.max_words:
            self.clear()
        if new := [w for w in distinct if w not in self.index]:
            self._add(new)
        known = np.fromiter(map(self.index.__getitem__, distinct), np.int64, len(distinct))
        return known[coded.indices.to_numpy()] if len(distinct) else np.zeros(0, np.int64), text_starts, marks

    def ids_of(self, at: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces at these places in a row, and each text's start among them."""
        lengths = self.lengths[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[ranges(self.starts[at], lengths)], ends[text_starts]


class HashedWords(WordCache):
    """Also keeps a 64-bit hash of each piece, and tells those of whole words whatever their case."""

    def clear(self) -> None:
        super().clear()
        self.hashes = np.zeros(1 << 16, np.uint64)

    def _add(self, words: list[str]) -> None:
        first = len(self.index)
        super()._add(words)
        self.hashes = _with_room(self.hashes, len(self.index))
        self.hashes[first:len(self.index)] = np.fromiter(map(_word_hash, words), np.uint64, len(words))

    def word_hashes(self, at: np.ndarray, text_starts: np.ndarray, marks: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in a row, and each text's start among them, from what ``places`` found."""
        hashes = self.hashes[at]
        hashes[marks - 1] = hashes[marks - 1] * MARKED + hashes[marks]
        # Texts may begin and end with an empty piece, which is no word.
        is_word = at != self.index.get("", -1)
        is_word[marks] = False
        return hashes[is_word], np.concatenate([[0], np.cumsum(is_word)])[text_starts]


def _word_hash(word: str) -> int:
    """Hash of a word in lower case (A to Z), the same whether or not a mark at its end was parted."""
    raw = word.encode().lower()
    if len(raw) > 1 and raw[-1] in b",." and raw[-2:-1].isalpha():
        return (xxhash.xxh64_intdigest(raw[:-1]) * int(MARKED) + xxhash.xxh64_intdigest(raw[-1:])) % (1 << 64)
    return xxhash.xxh64_intdigest(raw)


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    if size <= len(values):
        return values
    return np.concatenate([values, np.zeros(max(size, 2 * len(values)) - len(values), values.dtype)])


def library_words(tokenizer_json: str) -> WordsToIds:
    """Encode words with the tokenizers library.

    Plain words skip its normalizer and split pattern, which take most of its time; every other
    word goes through the whole tokenizer, special tokens included.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    whole = Tokenizer.from_str(tokenizer_json)
    whole.no_truncation()
    whole.no_padding()
    plain = Tokenizer(whole.model)
    plain.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    suffix = whole.model.end_of_word_suffix or ""
    vocabulary = plain.get_vocab()
    # Bytes that each id stands for, which tell where a word's ids end.
    sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
    for token, i in vocabulary.items():
        sizes[i] = len(token.removesuffix(suffix))

    def encode_parts(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts without white space, which are encoded many to a line."""
        lines = [" ".join(parts[i:i + LINE_WORDS]).lower() for i in range(0, len(parts), LINE_WORDS)]
        ids, _ = joined_ids([e.ids for e in plain.encode_batch_fast(lines, add_special_tokens=False)])
        spaces = np.flatnonzero(np.frombuffer(" ".join([*lines, ""]).encode(), np.uint8) == ord(" "))
        ends = np.searchsorted(np.cumsum(sizes[ids]), spaces - np.arange(len(spaces))) + 1
        return ids, np.diff(ends, prepend=0)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [PLAIN_WORD.fullmatch(w) for w in words]
        is_plain = np.fromiter((m is not None for m in found), bool, len(found))
        parts = [part for m in found if m for part in m.groups() if part]
        marked = np.fromiter((m[2] != "" for m in found if m), bool, int(is_plain.sum()))
        stems, counts = encode_parts(parts)
        others, lengths = joined_ids([e.ids for e in whole.encode_batch_fast(
            [w for w, m in zip(words, found) if not m], add_special_tokens=False)])
        out = np.zeros(len(words), np.int64)
        out[is_plain] = segment_sums(counts, np.concatenate([[0], np.cumsum(marked + 1)]))
        out[~is_plain] = lengths
        of_plain = np.repeat(is_plain, out)
        ids = np.empty(len(of_plain), np.uint32)
        ids[of_plain], ids[~of_plain] = stems, others
        return ids, out

    return encode
