"""Weighted SimHash fingerprints of documents, and search within a Hamming radius.

The terms are pairs of neighbouring words.  Each term's hash votes for or against every bit with a
weight that grows with its length, as long terms are rarer and say more; the signs of the sums are
the fingerprint.

For the search, fingerprints are cut into two blocks more than the radius.  Two fingerprints within the
radius then have at least two equal blocks, wherever they differ.  Each task sorts its share of them in one
table for every two blocks, permuted to the front, and looks up what begins like a searched fingerprint;
then full distances are checked.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.bits import bit_votes
from starmart.llm.texts import LOWEST_ID, id_and_text, range_bounds, ranges, slices, staged, words_of

BITS = 128
# Documents per partition while neighbours in id order are compared.
DOCS_PER_PARTITION = 10_000
# Terms whose votes are summed at once.
BLOCK = 1 << 16
# Fingerprints in one task's tables, and searched ones that every task holds.
INDEXED, SENT = 500_000, 1_000_000
# Distances checked at once, beside those of one more bucket.
COMPARED = 1_000_000


def _mixed(values: np.ndarray, factor: int) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(factor)
    return values ^ (values >> np.uint64(29))


def simhash(texts: pa.Array) -> np.ndarray:
    """Fingerprints as an array of two unsigned 64-bit halves per text; 0 for a text of no words."""
    words, starts = words_of(texts)
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in distinct], np.uint64)
    sizes = np.fromiter(map(len, distinct), np.float64, len(distinct))
    code = coded.indices.to_numpy()
    out = np.zeros((len(texts), 2), np.uint64)
    for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
        here = code[a:b]
        here = here[sizes[here] > 0]
        votes = np.zeros(BITS, np.float64)
        for j in range(0, len(here), BLOCK):
            left = here[j:j + BLOCK]
            right = here[j + 1:j + 1 + BLOCK]
            if len(right) < len(left) and j + len(left) > 1:
                left = left[:len(right)]  # the last word has been the right one of a pair
            term, weight = hashes[left], sizes[left]
            if len(right):
                term, weight = _mixed(term, 0x9E3779B97F4A7C15) + hashes[right], weight + sizes[right]
            halves = np.stack([_mixed(term, 0xBF58476D1CE4E5B9), _mixed(term, 0x94D049BB133111EB)], 1)
            votes += bit_votes(halves, weight)
        out[i] = np.packbits(votes > 0, bitorder="little").view(np.uint64)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated cosine similarity of the texts' weighted terms, 0 to 1, from fingerprints."""
    distance = np.bitwise_count(a ^ b).sum(axis=1)
    return np.clip(np.cos(np.pi * distance / BITS), 0, 1)


def _hex(values: np.ndarray) -> pa.Array:
    return pa.array([f"{high:016x}{low:016x}" for high, low in values.tolist()], pa.string())


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints for a partition in descending id order, closed by the document that follows."""
    held = None
    for batch in batches:
        for part in slices(batch):
            if held is not None:
                yield from _with_next(held, part.column("text")[0].as_py())
            held = part
    if held is not None:
        yield from _with_next(held, "")  # only the closing row has none after it


def _with_next(part: pa.RecordBatch, following: str) -> Iterator[pa.RecordBatch]:
    own = np.flatnonzero(~part.column("closing").to_numpy(zero_copy_only=False))
    if not len(own):
        return
    texts = part.column("text").to_pylist() + [following]
    edited = []
    for i in own:
        half = len(texts[i]) // 2
        edited.append(texts[i][:len(texts[i]) - half] + texts[i + 1][:half])
    prints = simhash(pa.array(texts, pa.string()))
    changed = simhash(pa.array(edited, pa.string()))
    now = prints[own]
    yield pa.RecordBatch.from_arrays([
        part.column("doc_id").take(pa.array(own)),
        pa.array([len(texts[i]) for i in own], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        _hex(now), _hex(changed), pa.array(likeness(now, changed)),
        pa.array(likeness(now, prints[own + 1])),
        pa.array(now[:, 0].view(np.int64)), pa.array(now[:, 1].view(np.int64)),
    ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited",
        "near_next", "high", "low"])


def compared_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, its edited version and the next document's, and compare them.

    Documents follow each other by descending ``doc_id``, then text; null ids come last, and the
    first document follows the last.  The edited text has its last half, rounded down to whole code
    points, replaced by as many from the start of the next text, or all of it.  A null text counts
    as empty, and a text without words has fingerprint 0.  Other columns are ignored.
    """
    rows = id_and_text(docs).withColumn("at", F.coalesce("doc_id", F.lit(LOWEST_ID)))
    ids = rows.select("at")
    count = ids.count()
    parts = max(1, math.ceil(count / DOCS_PER_PARTITION),
                min(count, docs.sparkSession.sparkContext.defaultParallelism))
    bounds = range_bounds(ids, "at", parts)
    # A part holds the documents from one bound to the next, the highest ids first.
    part = F.size(F.filter(F.array(*map(F.lit, bounds)) if bounds else F.array().cast("array<double>"),
                           lambda bound: F.col("at") < bound))
    firsts = {r.part: r.first for r in ids.select(part.alias("part"), "at").groupBy("part")
              .agg(F.max("at").alias("first")).collect()}
    filled = sorted(firsts)
    # The first document of each part also closes the part before it.
    closes = {firsts[p]: filled[i - 1] for i, p in enumerate(filled)}
    own = F.struct(part.alias("part"), F.lit(False).alias("closing"))
    if closes:
        before = F.create_map(*[F.lit(v) for pair in closes.items() for v in pair])[F.col("at")]
        places = F.when(before.isNotNull(), F.array(own, F.struct(
            before.alias("part"), F.lit(True).alias("closing")))).otherwise(F.array(own))
    else:
        places = F.array(own)
    placed = rows.withColumn("place", F.explode(places)).select("place.*", "at", "doc_id", "text")
    return (placed.repartitionById(max(1, len(bounds) + 1), F.col("part"))
            .sortWithinPartitions("closing", F.desc("at"), "text")
            .select("doc_id", "text", "closing")
            .mapInArrow(_compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint "
                        "string, edited_fingerprint string, near_edited double, near_next double, "
                        "high long, low long"))


def blocks_of(prints: np.ndarray, count: int) -> np.ndarray:
    """``count`` blocks of nearly equal width of fingerprints given as two halves, the lower bits first."""
    low, high = prints[:, 1], prints[:, 0]
    out = np.empty((count, len(prints)), np.uint64)
    for i in range(count):
        start, stop = BITS * i // count, BITS * (i + 1) // count
        if start >= 64:
            bits = high >> np.uint64(start - 64)
        else:
            bits = low >> np.uint64(start)
            if stop > 64:
                bits = bits | high << np.uint64(64 - start)
        out[i] = bits & np.uint64((1 << stop - start) - 1)
    return out


def near_pairs(asked: np.ndarray, held: np.ndarray, radius: int
               ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places in ``asked`` and in ``held``, and the distance, of each pair within ``radius``.

    Every pair comes once, from the table of the first two blocks that are equal.
    """
    count = max(4, radius + 2)
    width = np.uint64(-(-BITS // count))
    wanted, own = blocks_of(asked, count), blocks_of(held, count)
    for i, j in combinations(range(count), 2):
        key = own[i] << width | own[j]
        if 2 * width <= 16:
            key = key.astype(np.uint16)  # sorted by counting
        order = np.argsort(key, kind="stable")
        table, leading = key[order], (wanted[i] << width | wanted[j]).astype(key.dtype)
        first = np.searchsorted(table, leading)
        size = np.searchsorted(table, leading, side="right") - first
        filled = np.flatnonzero(size)
        runs = np.flatnonzero(np.diff(np.cumsum(size[filled]) // COMPARED)) + 1
        for run in np.split(filled, runs):
            who = np.repeat(run, size[run])
            at = order[ranges(first[run], size[run])]
            distance = np.bitwise_count(asked[who] ^ held[at]).sum(axis=1, dtype=np.int32)
            near = np.flatnonzero(distance <= radius)
            equal = (wanted[:j, who[near]] == own[:j, at[near]]).sum(axis=0)
            near = near[equal == 1]  # block i alone
            if len(near):
                yield who[near], at[near], distance[near]


def _halves(rows: pa.Table) -> np.ndarray:
    return np.stack([rows[c].to_numpy() for c in ("high", "low")], axis=1).view(np.uint64)


def near_matches(searched: DataFrame, prints: DataFrame, radius: int) -> DataFrame:
    """For each distinct fingerprint of ``searched``, all those of ``prints`` within ``radius`` bits.

    Both have ``doc_id`` and the halves ``high`` and ``low`` as longs.  ``listed_at`` is the smallest
    searched id with the fingerprint.  ``near`` has one entry per distinct fingerprint, an equal one
    included: the smallest ``doc_id`` that has it, the number ``n_docs`` of rows that do, and the
    ``bits`` that differ.  ``n_docs`` beside it is the sum.
    """
    spark = prints.sparkSession
    classes = staged(prints.groupBy("high", "low").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n_docs")), "distinct-fingerprints")
    parts = max(math.ceil(classes.count() / INDEXED), spark.sparkContext.defaultParallelism)
    classes = classes.repartition(parts)
    rounds = max(1, math.ceil(searched.count() / SENT))
    found = []
    for number in range(rounds):
        asked = spark.sparkContext.broadcast(_halves(
            searched.where(F.pmod(F.xxhash64("high", "low"), F.lit(rounds)) == number)
            .select("high", "low").distinct().toArrow()))

        def run(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            batches = [*batches]
            if not batches:
                return
            held = pa.Table.from_batches(batches).combine_chunks()
            for who, at, bits in near_pairs(asked.value, _halves(held), radius):
                order = np.argsort(who, kind="stable")
                one, starts = np.unique(who[order], return_index=True)
                ids, docs = (held[c].chunk(0).take(pa.array(at[order])) for c in ("doc_id", "n_docs"))
                near = pa.StructArray.from_arrays([ids, docs, pa.array(bits[order])],
                                                  ["doc_id", "n_docs", "bits"])
                halves = asked.value[one].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                     pa.array(np.add.reduceat(docs.to_numpy(), starts)),
                     pa.ListArray.from_arrays(pa.array([*starts, len(who)], pa.int32()), near)],
                    ["high", "low", "n_docs", "near"])

        found.append(classes.mapInArrow(run, "high long, low long, n_docs long, near "
                                             "array<struct<doc_id: long, n_docs: long, bits: int>>"))
    first = searched.groupBy("high", "low").agg(F.min("doc_id").alias("listed_at"))
    return (reduce(DataFrame.union, found).groupBy("high", "low")
            .agg(F.sum("n_docs").alias("n_docs"),
                 F.array_sort(F.flatten(F.collect_list("near"))).alias("near"))
            .join(first, ["high", "low"]))


def fingerprint_report(docs: DataFrame, radius: int, search_every: int) -> DataFrame:
    """``compared_with_next`` plus what is near to documents whose id is divisible by ``search_every``.

    ``n_near`` is the number of other documents whose fingerprints lie within ``radius``, copies
    included.  Searched documents of one fingerprint have the same matches, which are listed once, as
    ``near`` of the document ``listed_at``.  An entry stands for all documents with the fingerprint of
    its ``doc_id``; see ``near_matches``.
    """
    found = staged(compared_with_next(docs), "fingerprints")
    searched = F.col("doc_id") % search_every == 0
    matches = near_matches(found.where(searched), found, radius)
    return found.join(matches, (found.high == matches.high) & (found.low == matches.low) & searched, "left") \
        .select(*(found[c] for c in found.columns if c not in ("high", "low")),
                (matches.n_docs - 1).alias("n_near"), "listed_at",
                F.when(found.doc_id == F.col("listed_at"), F.col("near")).alias("near"))
