"""Shards of stored documents, brought to new capacities by moving the fewest bytes.

A store holds documents in files per shard.  What one task wrote for a shard is a block.  From the
shards' sizes and the new capacities, a minimum-cost flow says how many bytes move between which
shards.  Each shard gives up its last blocks; a block in which a transfer ends is cut between two
documents.  Only moved and cut blocks are rewritten.
"""

from __future__ import annotations

from collections import deque

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KEYS = ["shard", "block"]


def cheapest_flow(supply: list[int], capacity: list[int], cost: np.ndarray) -> np.ndarray:
    """Units sent from each source to each target: all of ``supply``, at the least total cost.

    ``cost[i][j]`` is the cost of a unit from i to j.  Raises ValueError if capacity falls short.
    """
    if sum(capacity) < sum(supply):
        raise ValueError(f"capacity {sum(capacity)} can't hold {sum(supply)}")
    n, m = len(supply), len(capacity)
    flow = np.zeros((n, m), np.int64)
    left, room = list(supply), list(capacity)
    while any(left):
        # Cheapest path from any source with supply to any target with room; steps back from a
        # target to a source undo flow at the cost it had.
        price = [0 if units else np.inf for units in left] + [np.inf] * m
        before: list[int | None] = [None] * (n + m)
        queue = deque(i for i in range(n) if left[i])
        while queue:
            at = queue.popleft()
            steps = ([(n + j, cost[at][j]) for j in range(m)] if at < n else
                     [(i, -cost[i][at - n]) for i in range(n) if flow[i][at - n]])
            for to, step in steps:
                if price[at] + step < price[to]:
                    price[to], before[to] = price[at] + step, at
                    queue.append(to)
        end = min((j for j in range(m) if room[j]), key=lambda j: price[n + j])
        path = [n + end]
        while (previous := before[path[-1]]) is not None:
            path.append(previous)
        units = min(left[path[-1]], room[end],
                    *(flow[b][a - n] for b, a in zip(path, path[1:]) if b < n))
        for b, a in zip(path, path[1:]):
            if b >= n:
                flow[a][b - n] += units
            else:
                flow[b][a - n] -= units
        left[path[-1]] -= units
        room[end] -= units
    return flow


def text_size() -> Column:
    """Bytes a document takes in a shard: its text in UTF-8, none for a null, and an end mark."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def write_store(docs: DataFrame, home: Column, path: str) -> StructType:
    """Write ``docs`` to a new store at ``path``, each document in its ``home`` shard; return the
    store's schema, which an empty one can't tell.

    The store adds the columns ``shard``, ``block``, ``row`` and ``size``, so ``docs`` mustn't have
    columns of these names, in any case.
    """
    row = F.monotonically_increasing_id()
    rows = (docs.withColumns({"shard": home.cast("int"), "size": text_size(), "row": row})
            .withColumn("block", F.shiftright("row", 33)))  # the number of the writing task
    rows.write.partitionBy("shard").parquet(path)
    return rows.schema


def _block_plan(blocks: DataFrame, flow: np.ndarray) -> DataFrame:
    """Where the bytes of each block go: ``target`` from ``first`` up to ``last`` in its shard.

    A shard first keeps what stays, then serves its transfers by target.
    """
    spark = blocks.sparkSession
    runs = []
    for shard, sent in enumerate(flow.tolist()):
        first = 0
        for target in sorted(range(len(sent)), key=lambda t: (t != shard, t)):
            if sent[target]:
                runs.append((shard, target, first, first + sent[target]))
                first += sent[target]
    sent = spark.createDataFrame(runs, "shard int, target int, first long, last long")
    order = Window.partitionBy("shard").orderBy("block")  # blocks are few: one per task and shard
    placed = blocks.withColumn("end", F.sum("bytes").over(order)).withColumn(
        "start", F.col("end") - F.col("bytes"))
    return placed.join(F.broadcast(sent), "shard").where("first < end and last > start")


def reshard(spark: SparkSession, store: str, moved: str, capacities: list[int] | int,
            schema: StructType | None = None) -> DataFrame:
    """Bring the store at ``store`` to new shard capacities in bytes, or to that many equal shards.

    Moved and cut blocks are written to the new folder ``moved``.  Returns all documents as they lie
    now: the store's columns with the new ``shard``, and ``block``, negative for rewritten ones.
    """
    held = (spark.read.schema(schema) if schema else spark.read).parquet(store)
    blocks = held.groupBy(*KEYS).agg(F.sum("size").alias("bytes"))
    sizes = {r.shard: r.n for r in blocks.groupBy("shard").agg(F.sum("bytes").alias("n")).collect()}
    supply = [sizes.get(i, 0) for i in range(max(sizes, default=-1) + 1)]
    if isinstance(capacities, int):
        capacities = [-(-sum(supply) // capacities)] * capacities
    cost = 1 - np.eye(len(supply), len(capacities), dtype=np.int64)
    plan = _block_plan(blocks, cheapest_flow(supply, capacities, cost)) if supply else None
    if plan is None:
        return held
    plan = plan.groupBy(*KEYS, "start").agg(
        F.sort_array(F.collect_list(F.struct("first", "last", "target"))).alias("runs"))
    stays = (F.size("runs") == 1) & (F.col("runs")[0]["target"] == F.col("shard"))
    changed = plan.where(~stays)
    rows = held.join(F.broadcast(changed), KEYS)  # one row per rewritten block
    # A document goes where its first byte goes.  Blocks are bounded by what one task wrote.
    inside = Window.partitionBy(*KEYS).orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    cut = (held.select(*KEYS, "row", "size").join(F.broadcast(changed.where("size(runs) > 1")), KEYS)
           .withColumn("at", F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
           .select("row", F.filter("runs", lambda run: run["last"] > F.col("at"))[0]["target"]
                   .alias("cut_target")))
    whole = rows.where("size(runs) = 1").withColumn("target", F.col("runs")[0]["target"])
    parts = rows.where("size(runs) > 1").join(cut, "row").withColumnRenamed("cut_target", "target")
    columns = [c for c in held.columns if c not in KEYS]
    new = whole.select(*columns, "block", "shard", "target").unionByName(
        parts.select(*columns, "block", "shard", "target"))
    (new.withColumn("block", -1 - (F.col("block") * len(supply) + F.col("shard")))
     .drop("shard").withColumnRenamed("target", "shard").write.partitionBy("shard").parquet(moved))
    kept = held.join(F.broadcast(changed.select(*KEYS)), KEYS, "left_anti")
    fresh = spark.read.schema(held.schema).parquet(moved)
    return kept.select(held.columns).unionByName(fresh.select(held.columns))


def with_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``: each document's place in its shard from 0 up, block after block."""
    counts = rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*KEYS, F.coalesce(F.sum("n").over(order), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy(*KEYS).orderBy("row"))
    return (rows.withColumn("inside", inside).join(F.broadcast(offsets), KEYS)
            .withColumn("slot", F.col("offset") + F.col("inside") - 1).drop("offset", "inside"))


def home_shard(column: str, shards: int) -> Column:
    """Shard that documents with this value of ``column`` share at first; a null is like ''."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % shards


def balanced_by_bytes(docs: DataFrame, path: str, shards: int, home: str) -> DataFrame:
    """Store documents in ``shards`` of nearly equal bytes, as many as can with others of the same
    ``home`` column: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and gapless ``slot``.

    Shards differ by about the longest document.  Null texts have no bytes but an end mark; rows
    with null or equal ids are all kept.  Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    schema = write_store(docs.select("doc_id", "text", home), home_shard(home, shards), f"{path}/home")
    rows = reshard(spark, f"{path}/home", f"{path}/moved", shards, schema)
    narrow = rows.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         *KEYS, "row")
    return with_slots(narrow).select("doc_id", "size", "text_crc32", "shard", "slot")
