"""Near-duplicate documents: SimHash fingerprints linked by multi-index hashing.

A fingerprint is cut into segments and stored in one table per segment.  Two fingerprints within
the radius differ by only a few bits in at least one segment, so each looks up the small Hamming
ball around each of its segments and verifies the full distance to what it finds there.

Equal fingerprints are merged first.  A bucket's fingerprints are compared in blocks, which yield
links that connect the same fingerprints as all pairs would but number no more than the
fingerprints compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.bits import bit_votes
from starmart.llm.buckets import bucket_lists
from starmart.llm.components import connected_components
from starmart.llm.texts import LOWEST_ID, free_memory, id_and_text, slices, staged

BITS = 64
SEED = 42
# Shingles counted at once.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority of the bits of all shingle hashes of a UTF-8 text; 0 if it has no words.

    Letters A to Z are lower-cased and words end at ASCII white space.  Repeated shingles count
    each time; a text of fewer words than ``shingle`` is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.diff(ends, prepend=0)).tolist()
    ends = (ends - 1)[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)
    votes = np.zeros(BITS)
    for i in range(0, len(hashes), BLOCK):
        block = hashes[i:i + BLOCK]
        votes += bit_votes(block[:, None], None)
    return int(np.packbits(votes > 0, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, a hash of the text as ``text_key``, and its 64-bit ``fingerprint`` as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = np.array([fingerprint(t.as_buffer().to_pybytes(), shingle)
                                  for t in part.column("text")], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(found.view(np.int64))],
                    ["doc_id", "text_key", "fingerprint"])
            free_memory()

    return id_and_text(docs).withColumn("text_key", F.xxhash64("text")).mapInArrow(
        run, "doc_id long, text_key long, fingerprint long")


def segment_balls(radius: int, segments: int) -> list[tuple[int, int, np.ndarray]]:
    """Shift, width and flip masks of each segment: if two fingerprints are within ``radius``, one
    of them has a mask that makes a segment equal to the other's."""
    share, rest = divmod(radius, segments)
    out = []
    for i in range(segments):
        reach = share if i <= rest else share - 1
        low, high = BITS * i // segments, BITS * (i + 1) // segments
        masks = [sum(1 << b for b in bits) for k in range(reach + 1)
                 for bits in combinations(range(high - low), k)]
        if masks:
            out.append((low, high - low, np.array(masks, np.uint64)))
    return out


def segments_for(count: int, radius: int) -> int:
    """Number of segments for which lookups and comparisons together cost least."""

    def cost(segments: int) -> float:
        lookups = sum(len(masks) for _, _, masks in segment_balls(radius, segments))
        return lookups * (1 + 0.005 * count / 2 ** (BITS // segments))

    return min(range(2, max(3, radius + 1)), key=cost)


def spanning_links(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Links that connect whatever pairs within ``radius`` across both sides connect."""
    near = np.bitwise_count(left[:, None] ^ right[None, :]) <= radius
    rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    near = near[np.ix_(rows, columns)]
    if near.sum() <= 2 * (len(rows) + len(columns)):
        a, b = np.nonzero(near)
        return np.stack([left[rows[a]], right[columns[b]]])
    label, none = np.arange(len(rows)), len(rows)
    while True:
        across = np.where(near, label[:, None], none).min(0)
        again = np.minimum(label, np.where(near, across[None, :], none).min(1))
        if (again == label).all():
            break
        label = again
    return np.concatenate([np.stack([left[rows], left[rows[label]]]),
                           np.stack([right[columns], left[rows[across]]])], axis=1)


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = []
        for name in ("held", "probe"):
            lists = batch.column(name)
            starts = lists.offsets.to_numpy().astype(np.int64)
            sides.append((lists.flatten().to_numpy().view(np.uint64), starts - starts[0]))
        (held, h), (probe, p) = sides
        n_held, n_probe = np.diff(h), np.diff(p)
        pairs = n_held * n_probe
        found = []
        small = np.flatnonzero(pairs <= 64)
        row = np.repeat(small, pairs[small])
        k = np.arange(len(row)) - np.repeat(np.cumsum(pairs[small]) - pairs[small], pairs[small])
        a, b = held[h[row] + k // n_probe[row]], probe[p[row] + k % n_probe[row]]
        near = np.bitwise_count(a ^ b) <= radius
        found.append(np.stack([a[near], b[near]]))
        found += [spanning_links(held[h[i]:h[i + 1]], probe[p[i]:p[i + 1]], radius)
                  for i in np.flatnonzero(pairs > 64)]
        a, b = np.concatenate(found, axis=1)
        a, b = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)])[:, a != b], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                         ["a", "b"])


def linked_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the long ``fingerprint`` values within ``radius``."""
    count = distinct.count()
    balls = segment_balls(radius, segments_for(count, radius))

    def rows(probing: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch.column(0).to_numpy().view(np.uint64)
                for table, (shift, width, masks) in enumerate(balls):
                    segment = (values >> np.uint64(shift)) & np.uint64((1 << width) - 1)
                    use = masks if probing else masks[:1]  # the first mask flips nothing
                    bucket = (segment[:, None] ^ use[None, :]).ravel() | np.uint64(table << 56)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket.view(np.int64)),
                         pa.array(np.repeat(values, len(use)).view(np.int64))],
                        ["bucket", "probe" if probing else "held"])
        return run

    held = bucket_lists(distinct.mapInArrow(rows(False), "bucket long, held long"),
                        count * len(balls), ["held"])
    probes = bucket_lists(distinct.mapInArrow(rows(True), "bucket long, probe long"),
                          count * sum(len(m) for _, _, m in balls), ["probe"])
    return held.join(probes, "bucket").select("held", "probe").mapInArrow(
        lambda batches: _links(batches, radius), "a long, b long")


def _linked(docs: DataFrame, shingle: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of all rows, and per distinct fingerprint the first row ``first`` of its component.

    Rows are in order of ``doc_id``, nulls last, then ``text_key``.
    """
    found = staged(fingerprints(docs, shingle), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    groups = staged(found.groupBy("fingerprint").agg(F.min(row).alias("first")), "groups")
    roots = connected_components(linked_fingerprints(groups.select("fingerprint"), radius))
    groups = groups.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = groups.groupBy("root").agg(F.min("first").alias("first"))
    return found, groups.select("fingerprint", "root").join(smallest, "root").drop("root")


def duplicate_components(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; ``component_id`` is
    the smallest ``doc_id`` reachable over links.  Null, empty and blank texts have fingerprint 0
    and are linked like any others.  Repeated rows stay; a component whose ids are all null has a
    null ``component_id``.  Other columns are ignored.
    """
    found, groups = _linked(docs, shingle, radius)
    return found.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def without_duplicates(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``docs`` with one row of each component: that of the smallest ``doc_id``, nulls last.

    Rows with the same ``doc_id`` are told apart by their texts, and of equal rows one stays.
    """
    found, groups = _linked(docs, shingle, radius)
    names = ["row_id", "row_text"]
    key = [F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST_ID)).alias(names[0])]
    first = groups.select("first.*").distinct().select(*key, F.col("text_key").alias(names[1]))
    first = staged(found.select(*key, F.col("text_key").alias(names[1])).join(first, names)
                   .groupBy(names).agg(F.count(F.lit(1)).alias("row_copies")), "first-rows")
    keyed = docs.select("*", *key, F.xxhash64(F.coalesce("text", F.lit(""))).alias(names[1]))
    once = keyed.join(first.where("row_copies = 1").hint("shuffle_hash"), names, "left_semi")
    again = keyed.join(first.where("row_copies > 1"), names, "left_semi").dropDuplicates(names)
    return once.union(again).drop(*names)
