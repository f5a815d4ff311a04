"""Documents as Arrow batches: bounded slices, null handling and a shared folder for staged tables."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import shared_dir
from starmart.sources.tables import read_table

# Text held in work arrays at once; a longer single text forms a slice of its own.
SLICE_BYTES = 8_000_000
# The same where whole rows are held beside it.
FILTERED_BYTES = 2_000_000
# Stands for a null id where ids are put in order.
LOWEST_ID = -(1 << 63)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus table of ``folder``."""
    return read_table(spark, folder, "documents")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Columns ``doc_id`` (long) and ``text``, a null text being the empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back, which cuts its lineage."""
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def range_bounds(rows: DataFrame, column: str, parts: int) -> list[float]:
    """At most ``parts - 1`` ascending values that cut the long ``column`` into like numbers of rows.

    Unlike ``repartitionByRange`` this reads that column alone, not all that the rows were made from.
    """
    shares = [i / parts for i in range(1, parts)]
    return sorted(set(rows.approxQuantile(column, shares, 0.1 / parts))) if shares else []


def free_memory() -> None:
    """Give freed memory back to the system, as Spark keeps workers, with all they hold, for later stages."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # GNU systems only
        trim(0)


def reuse_memory() -> None:
    """Keep freed arrays of up to 4 MB for the next ones, for loops that make many of the same size.

    By default such an array goes back to the system, which then clears every page of the next one.
    """
    if option := getattr(ctypes.CDLL(None), "mallopt", None):  # GNU systems only
        for name, size in ((-3, 1 << 22), (-1, 1 << 26)):  # M_MMAP_THRESHOLD, M_TRIM_THRESHOLD
            option(name, size)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; a null counts as empty."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def slices(batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows with at most ``max_bytes`` of text, or one longer row."""
    ends = np.cumsum(byte_lengths(batch.column("text")))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def kept_rows(docs: DataFrame, prepare: Callable[[], Callable[[pa.Array], np.ndarray]]) -> DataFrame:
    """The rows of ``docs`` whose texts pass; a null text counts as empty.

    Each task calls ``prepare`` for the function that tells which texts pass.  Rows are judged where
    they are read, so no text is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = prepare()
        for batch in batches:
            for part in slices(batch, FILTERED_BYTES):
                yield part.filter(pa.array(keep(pc.fill_null(part.column("text"), ""))))
            free_memory()

    return docs.mapInArrow(run, docs.schema)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All pieces between ASCII white space, text after text, and the start of each text's pieces.

    A text that begins or ends with white space, and an empty text, gives an empty piece there.
    """
    split = pc.ascii_split_whitespace(texts)
    starts = split.offsets.to_numpy().astype(np.int64)
    return split.flatten(), starts - starts[0]


def parted_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """As ``words_of``, with a comma or full stop that ends a word as a piece of its own.

    Only marks right after a letter a to z are parted, as in ``end.`` but not in ``end...``.  The last
    array holds the places of the parted marks.
    """
    words, starts = words_of(texts)
    bounds = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    if not len(data):
        return words, starts, np.zeros(0, np.int64)
    ends = bounds[1:]
    last, prior = data[np.maximum(ends - 1, 0)], data[np.maximum(ends - 2, 0)]
    parted = ((last == ord(",")) | (last == ord("."))) & (prior >= ord("a")) & (prior <= ord("z"))
    parted &= ends - bounds[:-1] > 1
    shift = np.concatenate([[0], np.cumsum(parted)])
    cuts = np.empty(len(bounds) + shift[-1], np.int32)
    cuts[np.arange(len(bounds)) + shift] = bounds
    at = np.flatnonzero(parted)
    cuts[at + shift[at] + 1] = ends[at] - 1
    pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), words.buffers()[2])
    return pieces, starts + shift[starts], at + shift[at] + 1


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values[starts[i]:starts[i + 1]]`` for each i; empty segments give 0."""
    running = np.concatenate([[0], np.cumsum(values)])
    return running[starts[1:]] - running[starts[:-1]]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] .. starts[i] + lengths[i] - 1`` of all i, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - ends + lengths, lengths) + np.arange(total)
