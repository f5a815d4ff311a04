"""Prefix trie of conversations: which openings they share, and what sharing them would save.

Conversations are sorted by their turns, so those that share an opening lie side by side.  Each
task takes runs of sorted conversations.  Their neighbours' common depths are edges of a union-find
forest; edges join components from the deepest up, and every join makes a branching node, or adds to
one of the same depth.  Nodes of a single child lie on the edges between those.

Only openings of a run's first and last conversation can go on in another run.  Each run's tree is
contracted to these two paths, which are added up across the boundaries; all other nodes are done.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.texts import ranges, staged
from starmart.operators.joins import join_small

DIGEST_BYTES = 16
# Turns and conversations put in one forest.
FOREST_ITEMS = 500_000
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NO_ENDS = hashlib.sha256(b"").hexdigest()

# ``node`` and ``parent`` are set where that node's members may go on in another forest.  A root
# also holds its forest's first and last conversation.
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string, node binary, parent binary, "
         "forest long, ends string, first array<binary>, words array<long>, last array<binary>")
SHARED = "node binary, depth long, n_children long, n_leaves long, saved_tokens long"


def turn_sequences(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``conv_id`` with the digests and the word counts of its turns in order, one row each."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if ids is not None:
        rows = rows.union(ids.select(F.col("conv_id").cast("long"), F.lit(None).cast(
            rows.schema["t"].dataType)))
    ordered = F.sort_array(F.collect_list("t"))  # leaves out the nulls of ``ids``
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(ordered.alias("t")).select(
        "conv_id", F.col("t.digest").alias("digests"), F.col("t.words").alias("words"))


def digest_rows(digests: list[bytes]) -> np.ndarray:
    """Digests as rows of two numbers, which compare fast."""
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def prefix_ids(digests: np.ndarray, depth: int) -> list[bytes]:
    """Names of a conversation's openings of 0 to ``depth`` turns."""
    running = hashlib.blake2b(digest_size=DIGEST_BYTES)
    out = [running.digest()]
    for turn in digests[:depth]:
        running.update(turn.tobytes())
        out.append(running.digest())
    return out


def common_depths(turns: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number of leading turns that each conversation but the last shares with the next one."""
    lengths = np.diff(starts)
    shorter = np.minimum(lengths[:-1], lengths[1:])
    differ = (turns[ranges(starts[:-2], shorter)] != turns[ranges(starts[1:-1], shorter)]).any(1)
    at = np.append(np.flatnonzero(differ), len(differ))
    ends = np.cumsum(shorter)
    begins = ends - shorter
    return np.minimum(at[np.searchsorted(at, begins)], ends) - begins


class Branches:
    """Branching nodes and ends of sorted conversations, made by joining neighbours.

    Per node: ``depth``, the rows ``low`` to ``high`` that start with it, their smallest id
    ``least`` and the node ``above`` it (-1: none).  The last node is the root.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, shared: np.ndarray):
        count = len(ids)
        self.leader = list(range(count))
        depth, above = lengths.tolist(), [-1] * count
        low, high, least = list(range(count)), list(range(count)), ids.tolist()
        top, same = list(range(count)), np.ones(count, bool)
        depths = shared.tolist()
        for row in np.argsort(-shared, kind="stable").tolist():
            left, right, at = self.find(row), self.find(row + 1), depths[row]
            a, b = top[left], top[right]
            begin, end, smallest = low[a], high[b], min(least[a], least[b])
            if depth[a] == at == depth[b]:  # two copies of a conversation
                joined, same[b] = a, False
            elif depth[a] == at:
                joined, above[b] = a, a
            else:
                joined = above[a] = above[b] = len(depth)
                for values in (depth, above, low, high, least):
                    values.append(0)
                depth[joined], above[joined] = at, -1
            low[joined], high[joined], least[joined] = begin, end, smallest
            self.leader[right], top[left] = left, joined
        root = top[self.find(0)]
        if depth[root]:
            above[root] = len(depth)
            for values, value in zip((depth, above, low, high, least),
                                     (0, -1, 0, count - 1, least[root])):
                values.append(value)
        kept = np.concatenate([same, np.ones(len(depth) - count, bool)])
        number = np.cumsum(kept) - 1
        self.depth, self.low, self.high, self.least = (
            np.array(v, np.int64)[kept] for v in (depth, low, high, least))
        over = np.array(above, np.int64)[kept]
        self.above = np.where(over < 0, -1, number[over])

    def find(self, row: int) -> int:
        leader = self.leader
        while leader[row] != row:
            leader[row] = row = leader[leader[row]]
        return row


def forest(ids: np.ndarray, turns: np.ndarray, words: np.ndarray, starts: np.ndarray,
           number: int) -> pa.RecordBatch:
    """All nodes of a run of sorted conversations, row i having ``turns[starts[i]:starts[i + 1]]``."""
    lengths, last = np.diff(starts), len(ids) - 1
    shared = common_depths(turns, starts)
    tree = Branches(ids, lengths, shared)
    # A step is a node: each one of ``tree`` and those of a single child above it.
    over = np.where(tree.above < 0, -1, tree.depth[tree.above])
    steps = tree.depth - over
    of = np.repeat(np.arange(len(steps)), steps)
    depth = ranges(over + 1, steps)
    low, high, least = tree.low[of], tree.high[of], tree.least[of]
    is_end = depth == tree.depth[of]
    branches = np.bincount(tree.above[tree.above >= 0], minlength=len(steps))

    before = np.concatenate([[0], np.cumsum(words)])  # words before each turn

    def words_until(row: np.ndarray, turn: np.ndarray) -> np.ndarray:
        return before[starts[row] + turn] - before[starts[row]]

    # A row repeats the turns that it shares with the row before it.
    repeated = np.cumsum(np.concatenate([[0], words_until(np.arange(1, last + 1), shared)]))
    saved = repeated[high] - repeated[low] - (high - low) * words_until(low, np.maximum(depth - 1, 0))
    childless = np.append(lengths[:-1] > shared, True)
    leaves = np.concatenate([[0], np.cumsum(childless)])

    # Copies of the conversation that ends in a node come first among its members.
    fresh = np.flatnonzero(np.concatenate(
        [[True], (shared < lengths[:-1]) | (lengths[1:] > lengths[:-1]), [True]]))
    until = fresh[np.searchsorted(fresh, low, side="right")]
    ended = is_end & (lengths[low] == depth)

    is_open = (low == 0) | (high == last)
    sides = [prefix_ids(turns[starts[row]:starts[row + 1]], lengths[row]) for row in (0, last)]
    # The node above is the one step up, or the last step of the branching node above.
    first_step = depth == over[of] + 1
    last_step = np.cumsum(steps) - 1
    parent = np.where(first_step, np.where(tree.above[of] < 0, -1, last_step[tree.above[of]]),
                      np.arange(len(of)) - 1)

    def name(node: int) -> bytes | None:
        return sides[0 if low[node] == 0 else 1][depth[node]] if node >= 0 and is_open[node] else None

    digests, texts = np.full(len(of), NO_ENDS, object), np.full(len(of), None, object)
    for node in np.flatnonzero(ended).tolist():
        joined = ",".join(map(str, ids[low[node]:until[node]].tolist()))
        if is_open[node]:
            texts[node] = joined
        else:
            digests[node] = hashlib.sha256(joined.encode()).hexdigest()
    names = np.full(len(of), None, object)
    for node in np.flatnonzero(is_open).tolist():
        names[node] = name(node)
    root = int(np.flatnonzero(depth == 0)[0])

    def at_root(value: list, kind: pa.DataType) -> pa.Array:
        return pa.array([value if i == root else None for i in range(len(of))], pa.list_(kind))

    head, tail = (turns[starts[row]:starts[row + 1]] for row in (0, last))
    return pa.RecordBatch.from_arrays([
        pa.array(least), pa.array(depth), pa.array(least[parent], mask=parent < 0),
        pa.array(high - low + 1), pa.array(np.where(is_end, branches[of], 1)),
        pa.array(leaves[high + 1] - leaves[low]), pa.array(saved), pa.array(digests, pa.string()),
        pa.array(names, pa.binary()),
        pa.array(np.where(parent < 0, None, names[parent]), pa.binary()),
        pa.array(np.full(len(of), number)), pa.array(texts, pa.string()),
        at_root([t.tobytes() for t in head], pa.binary()),
        at_root(words[:lengths[0]].tolist(), pa.int64()),
        at_root([t.tobytes() for t in tail], pa.binary()),
    ], [c.split()[0] for c in NODES.split(", ")])


def _forests(batches: Iterator[pa.RecordBatch], items: int) -> Iterator[pa.RecordBatch]:
    """Forests of at most ``items`` turns and conversations, or one longer conversation."""
    held: list[pa.RecordBatch] = []
    size, number = 0, TaskContext.get().partitionId() << 32

    def flush() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        lists = rows.column("digests")
        starts = lists.offsets.to_numpy().astype(np.int64)
        turns = digest_rows(lists.flatten().to_pylist())
        return forest(rows.column("conv_id").to_numpy(), turns,
                      rows.column("words").flatten().to_numpy(), starts - starts[0], number)

    for batch in batches:
        ends = np.cumsum(np.diff(batch.column("digests").offsets.to_numpy()).astype(np.int64) + 1)
        start = 0
        while start < batch.num_rows:
            done = int(ends[start - 1]) if start else 0
            stop = int(np.searchsorted(ends, done + items - size, side="right"))
            if stop == start and not held:
                stop += 1
            if stop > start:
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1]) - done
            if stop < batch.num_rows:
                yield flush()
                held, size, number = [], 0, number + 1
            start = stop
    if held:
        yield flush()


def _shared_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the sums of neighbouring forests count twice, or not at all, per opening they share."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            depth = 0
            for a, b in zip(row["before"], row["first"]):
                if a != b:
                    break
                depth += 1
            words = np.concatenate([[0, 0], np.cumsum(row["words"][:depth])]).astype(np.int64)
            # The conversation before counts as childless, which it isn't if the next one goes on.
            whole = depth == len(row["before"])
            for at, node in enumerate(prefix_ids(digest_rows(row["first"]), depth)):
                rows.append((node, at, -int(at < depth), -int(whole), int(words[-1] - words[at])))
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])],
            [c.split()[0] for c in SHARED.split(", ")])


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's ids, whose parts come in order; no node's ids are held at once."""
    node, running = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array(
            [running.hexdigest()], pa.string())], ["node", "ends_sha256"])

    for batch in batches:
        for key, ends in zip(*(batch.column(c).to_pylist() for c in ("node", "ends"))):
            if key != node:
                if running:
                    yield done()
                node, running = key, hashlib.sha256(ends.encode())
            else:
                running.update(b"," + ends.encode())
    if running:
        yield done()


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None,
                      forest_items: int = FOREST_ITEMS) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``, from the empty one down.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``ids`` may name further
    conversations, which have no turns unless ``turns`` has some.  Turns are taken in order of
    ``turn``, nulls first, equal ones in a fixed order; a null role or text is the empty one.
    Repeated rows are turns of their own, rows without a ``conv_id`` are left out, and other
    columns are ignored.  No conversations give no rows.

    A node is named by ``conv_id``, the smallest of the conversations that start with it, and its
    ``depth`` in turns.  ``parent_conv_id`` is that of the node above.  ``n_convs`` counts the
    conversations, ``n_children`` the nodes right below and ``n_leaves`` the childless nodes from
    this one down.  ``saved_tokens`` is the number of words that need not be read again when every
    opening from here down is read once.  ``ends_sha256`` is the digest of the ids, ascending and
    joined by commas, of the conversations that end here.

    A conversation's turn digests (16 bytes each) must fit in a row; its texts need not.
    """
    spark = turns.sparkSession
    rows = staged(turn_sequences(turns, ids), "turn-sequences")
    items = rows.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(items / forest_items))
    order = ["digests", "conv_id"]  # the id deals many copies of a conversation over several tasks
    nodes = staged(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(
        lambda batches: _forests(batches, forest_items), NODES), "trie-nodes")

    paths = nodes.where("node IS NOT NULL")
    # One row per forest.
    neighbours = nodes.where("depth = 0").select(
        "first", "words", F.lag("last").over(Window.orderBy("forest")).alias("before"))
    twice = neighbours.where("before IS NOT NULL").mapInArrow(_shared_paths, SHARED)
    sums = paths.select("node", "parent", "depth", "conv_id", *SUMS).unionByName(
        twice, allowMissingColumns=True).groupBy("node").agg(
            F.max("parent").alias("parent"), F.max("depth").alias("depth"),
            F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in SUMS))
    ends = paths.where("ends IS NOT NULL").select("node", "forest", "ends").repartition(
        "node").sortWithinPartitions("node", "forest").mapInArrow(
            _end_digests, "node binary, ends_sha256 string")
    joined = staged(sums.join(ends, "node", "left").fillna(NO_ENDS, ["ends_sha256"]), "trie-paths")

    every = nodes.where("node IS NULL").unionByName(joined, allowMissingColumns=True)
    above = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return join_small(every, above, ["parent"], "left").select(
        "conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), *SUMS,
        "ends_sha256")
