"""Files of token ids in a canonical, length-limited Huffman code.

The code is built from the counts of all ids.  Each document is a block of its own that starts on a
32-bit boundary, with the bit offset of every 64th token beside it.  A reader looks codes up in one
table, and decodes all stretches between those offsets side by side.

The files are Parquet: one row per document in ascending ``doc_id`` order, with its place in that
order, its number of ids, the code and the offsets.  A second small table holds the code's lengths.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.llm.texts import LOWEST_ID, SLICE_BYTES, id_and_text, range_bounds, slices, staged
from starmart.llm.word_ids import HashedWords, WordCache, library_words, shipped

# Longest code, and so the size of the decoding table as a power of two.
MAX_BITS = 18
# Tokens between two stored bit offsets.
STRIDE = 64
# Encoded documents per output partition.
DOCS_PER_FILE = 10_000

FILE_COLUMNS = "place long, doc_id long, n_tokens long, code binary, strides binary"

_caches: dict[tuple[str, type[WordCache]], WordCache] = {}


def _cache(digest: str, file, kind: type[WordCache] = WordCache) -> WordCache:
    if (digest, kind) not in _caches:
        _caches.clear()
        _caches[digest, kind] = kind(library_words(file.value))
    return _caches[digest, kind]


def forget_words() -> None:
    """Free the encoded words that this worker keeps between tasks."""
    _caches.clear()


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code in an optimal prefix code of at most ``max_bits`` (package-merge).

    Symbols that never occur get length 0, a single symbol length 1.
    """
    lengths = np.zeros(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    order = order[counts[order] > 0]
    n = len(order)
    if n <= 1:
        lengths[order] = 1
        return lengths
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols don't fit codes of {max_bits} bits")
    weights = counts[order].astype(np.int64)
    single, row = [np.ones(n, bool)], weights
    for _ in range(max_bits - 1):
        even = len(row) // 2 * 2
        row = np.concatenate([weights, row[0:even:2] + row[1:even:2]])
        by_weight = np.argsort(row, kind="stable")
        row = row[by_weight]
        single.append(by_weight < n)
    taken = 2 * n - 2
    for is_single in reversed(single):
        singles = int(is_single[:taken].sum())
        lengths[order[:singles]] += 1
        taken = 2 * (taken - singles)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol."""
    codes = np.zeros(len(lengths), np.int64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    top = int(lengths.max(initial=0))
    steps = 1 << (top - lengths[order])
    codes[order] = (np.cumsum(steps) - steps) >> (top - lengths[order])
    return codes


class HuffmanCoder:
    """Encodes and decodes runs of ids with the canonical code of the given lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths, self.codes = lengths, canonical_codes(lengths)
        self.top = int(lengths.max(initial=1))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        # Every window of `top` bits names the id whose code it starts with, and that code's length.
        spans = 1 << (self.top - lengths[order])
        self.table = np.zeros(1 << self.top, np.int64)
        self.table[:spans.sum()] = np.repeat(order << 5 | lengths[order], spans)

    def encode(self, ids: np.ndarray, starts: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Code and bit offsets of each run ``ids[starts[i]:starts[i + 1]]``."""
        bits = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(bits)])
        words = (ends[starts[1:]] - ends[starts[:-1]] + 31) // 32
        first_word = np.concatenate([[0], np.cumsum(words)])
        counts = np.diff(starts)
        inside = ends[:-1] - np.repeat(ends[starts[:-1]], counts)
        at = inside + np.repeat(32 * first_word[:-1], counts)
        value = self.codes[ids].astype(np.uint64) << (64 - (at & 31) - bits).astype(np.uint64)
        # The codes in a 32-bit word share no bits, so their sum is exact and sets them all.
        size = int(first_word[-1]) + 1
        packed = np.bincount(at >> 5, (value >> np.uint64(32)).astype(np.float64), size)
        packed += np.bincount((at >> 5) + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64),
                              size + 1)[:size]
        raw = memoryview(packed.astype(">u4")).cast("B")
        code = [bytes(raw[4 * a:4 * b]) for a, b in zip(first_word[:-1], first_word[1:])]
        offsets = inside.astype("<u4")
        return code, [offsets[a:b:STRIDE].tobytes() for a, b in zip(starts[:-1], starts[1:])]

    def decode(self, code: list[bytes], strides: list[bytes], counts: np.ndarray) -> np.ndarray:
        """Ids of all runs in a row."""
        sizes = np.fromiter(map(len, code), np.int64, len(code))
        data = np.frombuffer(b"".join(code) + b"\0" * 8, np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        lanes = -(-counts // STRIDE)
        at = np.frombuffer(b"".join(strides), "<u4").astype(np.int64)
        at += np.repeat(8 * (np.cumsum(sizes) - sizes), lanes)
        lane = np.arange(len(at)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        left = np.minimum(np.repeat(counts, lanes) - lane * STRIDE, STRIDE)
        out = np.zeros(int(counts.sum()), np.uint32)
        to = np.cumsum(left) - left
        by_length = np.argsort(-left, kind="stable")
        at, to, left = at[by_length], to[by_length], left[by_length]
        for step in range(int(left.max(initial=0))):
            n = int(np.searchsorted(-left, -step, side="left"))
            here = at[:n]
            found = self.table[(window[here >> 3] >> (32 - self.top - (here & 7))
                                .astype(np.uint32)) & ((1 << self.top) - 1)]
            out[to[:n] + step] = found >> 5
            here += found & 31
        return out


def _binaries(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of each run ``values[starts[i]:starts[i + 1]]``."""
    offsets = pa.py_buffer((starts * values.itemsize).astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, offsets, pa.py_buffer(values)])


def _packed(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[pa.Array, pa.Array]:
    """Width and bytes of each text's ids with ``end_id`` after them."""
    ids = np.insert(ids, starts[1:], end_id)
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return (pa.array(np.full(len(starts) - 1, width, np.int32)),
            _binaries(ids.astype(f"<u{width}"), starts + np.arange(len(starts))))


def token_ids(docs: DataFrame, tokenizer: str, end_id: int,
              slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``doc_id`` and ``ids``: the text's ids, then ``end_id``, as little-endian 16- or 32-bit
    integers, as wide as the vocabulary asks for (``width`` bytes each).

    A worker encodes ``slice_bytes`` of text at once.
    """
    file = shipped(docs.sparkSession, tokenizer)
    digest = hashlib.sha256(file.value.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _cache(digest, file)
        for batch in batches:
            for part in slices(batch, slice_bytes):
                width, ids = _packed(*cache.encode(part.column("text")), end_id)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), width, ids], ["doc_id", "width", "ids"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, width int, ids binary")


def ids_and_words(texts: DataFrame, tokenizer: str, end_id: int, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """As ``token_ids``, with the 64-bit hashes of each text's words in ``words``, in place of its ``text``.

    Words lie between ASCII white space, and their letters A to Z count as lower-case.  The other columns
    of ``texts`` stay, and no text may be null.
    """
    file = shipped(texts.sparkSession, tokenizer)
    digest = hashlib.sha256(file.value.encode()).hexdigest()
    others = [c for c in texts.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _cache(digest, file, HashedWords)
        for batch in batches:
            for part in slices(batch, slice_bytes):
                at, starts, marks = cache.places(part.column("text"))
                words = _binaries(*cache.word_hashes(at, starts, marks))
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, others), *_packed(*cache.ids_of(at, starts), end_id), words],
                    [*others, "width", "ids", "words"])

    schema = StructType([texts.schema[c] for c in others]).add("width", "integer").add("ids", "binary").add("words", "binary")
    return texts.mapInArrow(run, schema)


def id_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a batch of ``token_ids`` in a row, and where each document's begin and end."""
    raw = batch.column("ids").to_pylist()
    widths = batch.column("width").to_pylist()
    runs = [np.frombuffer(r, f"<u{w}") for r, w in zip(raw, widths)]
    starts = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int64)
    return np.concatenate([np.zeros(0, np.int64), *runs]).astype(np.int64), starts


def id_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; as many rows as the vocabulary has ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            counts = np.bincount(id_runs(batch)[0], minlength=len(total))
            counts[:len(total)] += total
            total = counts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    rows = tokens.mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(max([r[0] for r in rows], default=0) + 1, np.int64)
    for i, n in rows:
        counts[i] = n
    return counts


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encode all documents and write them to the new folder ``path`` in ascending ``doc_id`` order.

    Null and empty texts hold only ``end_id``.  Rows with equal ids are all kept, next to each
    other; null ids come first.  Other columns are ignored.  An empty table gives empty files.
    """
    spark = docs.sparkSession
    tokens = staged(token_ids(docs, tokenizer, end_id), "token-ids")
    lengths = code_lengths(id_counts(tokens))
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths) if n], "id int, bits int") \
        .coalesce(1).write.parquet(f"{path}/lengths")
    code = spark.sparkContext.broadcast(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = HuffmanCoder(code.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 2_000):
                part = batch.slice(i, 2_000)
                ids, starts = id_runs(part)
                packed, strides = coder.encode(ids, starts)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(starts)),
                    pa.array(packed, pa.binary()), pa.array(strides, pa.binary()),
                ], ["doc_id", "n_tokens", "code", "strides"])

    # Null ids sort before all others.
    at = F.coalesce("doc_id", F.lit(LOWEST_ID))
    files = max(1, round(tokens.count() / DOCS_PER_FILE), spark.sparkContext.defaultParallelism)
    bounds = range_bounds(tokens.select(at.alias("at")), "at", files)
    file = F.lit(0)
    if bounds:
        file = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: at > bound))
    (tokens.mapInArrow(run, "doc_id long, n_tokens long, code binary, strides binary")
     .repartitionById(len(bounds) + 1, file).sortWithinPartitions("doc_id")
     .select(F.monotonically_increasing_id().alias("place"), "*")
     .write.option("compression", "none").parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """Decode the files in ``path``: ``place``, ``doc_id``, ``n_tokens`` and ``ids`` (array), or in
    its stead ``ids_crc32`` of the ids as little-endian unsigned 32-bit integers."""
    rows = spark.read.parquet(f"{path}/lengths").collect()  # at most one per vocabulary entry
    lengths = np.zeros(max([r.id for r in rows], default=0) + 1, np.int64)
    for r in rows:
        lengths[r.id] = r.bits
    code = spark.sparkContext.broadcast(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = HuffmanCoder(code.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 2_000):
                part = batch.slice(i, 2_000)
                counts = part.column("n_tokens").to_numpy()
                ids = coder.decode(part.column("code").to_pylist(),
                                   part.column("strides").to_pylist(), counts)
                ends = np.concatenate([[0], np.cumsum(counts)])
                if checksums:
                    raw = memoryview(ids.astype("<u4")).cast("B")
                    last = pa.array([zlib.crc32(raw[4 * a:4 * b])
                                     for a, b in zip(ends[:-1], ends[1:])], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                    pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("place"), part.column("doc_id"), part.column("n_tokens"), last],
                    ["place", "doc_id", "n_tokens", "ids_crc32" if checksums else "ids"])

    return spark.read.schema(FILE_COLUMNS).parquet(f"{path}/documents").mapInArrow(
        run, "place long, doc_id long, n_tokens long, "
             + ("ids_crc32 long" if checksums else "ids array<int>"))


def with_starts(tokens: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all documents before, in the files' order."""
    part = F.shiftright("place", 33)  # monotonically_increasing_id holds the partition up there
    in_part = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    rows = tokens.withColumn("part", part)
    offsets = (rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per file
               .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(in_part), F.lit(0)))
            .join(F.broadcast(offsets), "part")
            .withColumn("start", F.col("offset") + F.col("inside")).drop("part", "offset", "inside"))
