"""Benchmark items inside documents, allowing for edits.

An item may differ from a passage by a budget of edits.  Cut into one piece more than that, at
least one piece must occur unchanged, wherever the edits fall.  One automaton finds the pieces of
many items in a single pass over a text; around each hit, Myers' bit-parallel algorithm finds the
least number of edits that turn the item into part of the text.

Letters A to Z are compared in lower case, and tabs and line breaks as spaces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import id_and_text, kept_rows, slices

# Characters of items that go over the documents together; larger sets take several passes.
ITEM_CHARS = 2_000_000


class ItemMatcher:
    """Finds items, given as pairs of id and plain text, with edits up to a share of their length."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items, self.budgets, self.masks = items, [], []
        pieces = defaultdict(list)
        for number, (_, text) in enumerate(items):
            budget = int(len(text) * edit_share)
            self.budgets.append(budget)
            masks: dict[str, int] = defaultdict(int)
            for i, char in enumerate(text):
                masks[char] |= 1 << i
            self.masks.append(dict(masks))
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((number, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Id, least edits and end of the best match of each item within its budget."""
        windows: dict[int, list[list[int]]] = defaultdict(list)
        for last, places in self.automaton.iter(text):
            for number, end in places:
                budget = self.budgets[number]
                start = last + 1 - end - budget
                stop = start + len(self.items[number][1]) + 2 * budget
                of_item = windows[number]
                # Hits come by their end, so a window starts at most one item before the last one.
                if of_item and start <= of_item[-1][1] and stop >= of_item[-1][0]:
                    of_item[-1][:] = min(start, of_item[-1][0]), max(stop, of_item[-1][1])
                else:
                    of_item.append([start, stop])
        for number, of_item in windows.items():
            edits, end = min(self._best(number, text, max(0, a), b) for a, b in of_item)
            if edits <= self.budgets[number]:
                yield self.items[number][0], edits, end

    def _best(self, number: int, text: str, start: int, stop: int) -> tuple[int, int]:
        """Least edits between the item and any part of ``text[start:stop]``, and where it ends."""
        masks, size = self.masks[number], len(self.items[number][1])
        if text.find(self.items[number][1], start, stop) >= 0:
            return 0, text.find(self.items[number][1], start, stop) + size
        every, top = (1 << size) - 1, 1 << (size - 1)
        more, less, edits = every, 0, size  # bits: the column rises or falls by one at this row
        best = edits, start
        for at in range(start, min(stop, len(text))):
            equal = masks.get(text[at], 0)
            down = equal | less
            across = (((equal & more) + more) ^ more) | equal
            rises = less | (every & ~(across | more))
            falls = more & across
            if rises & top:
                edits += 1
            elif falls & top:
                edits -= 1
                if edits < best[0]:
                    best = edits, at + 1
            rises, falls = (rises << 1) & every, (falls << 1) & every
            more = falls | (every & ~(down | rises))
            less = rises & down
        return best


def plain(texts: pa.Array) -> pa.Array:
    """Texts as they are compared; every character keeps its place."""
    texts = pc.ascii_lower(texts)
    for space in "\t\n\v\f\r":
        texts = pc.replace_substring(texts, space, " ")
    return texts


def _batches_of_items(rows: Iterable, limit: int) -> Iterator[list[tuple[int, str]]]:
    held, size = [], 0
    for row in rows:
        if held and size + len(row.text) > limit:
            yield held
            held, size = [], 0
        held.append((row.item_id, row.text))
        size += len(row.text)
    if held:
        yield held


def _shared_items(benchmark: DataFrame, item_chars: int) -> Iterator[Broadcast]:
    """Ids and plain texts of all items, in parts of about ``item_chars`` characters."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("length(text) > 0")
    for held in _batches_of_items(items.toLocalIterator(), item_chars):
        texts = plain(pa.array([text for _, text in held], pa.string())).to_pylist()
        yield benchmark.sparkSession.sparkContext.broadcast(
            [(item_id, text) for (item_id, _), text in zip(held, texts)])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_share: float,
                      item_chars: int = ITEM_CHARS) -> DataFrame:
    """One row per document and benchmark item that it holds: ``doc_id``, ``item_id``, ``edits`` of
    the best match, and ``end_char``, the position after it.

    An item of n characters may differ by n times ``edit_share`` edits, rounded down, so short items
    must occur as they are.  Null and empty items match nothing, nor does a null or empty text.
    Repeated documents and items are reported each, nulls in ids included.
    """
    columns = "doc_id long, item_id long, edits int, end_char long"
    found = docs.sparkSession.createDataFrame([], columns)
    for shared in _shared_items(benchmark, item_chars):

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            matcher = ItemMatcher(shared.value, edit_share)
            for batch in batches:
                for part in slices(batch):
                    rows = [(doc_id, *match)
                            for doc_id, text in zip(part.column("doc_id").to_pylist(),
                                                    plain(part.column("text")).to_pylist())
                            for match in matcher.find(text)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[i] for r in rows], kind) for i, kind in
                         enumerate((pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
                        ["doc_id", "item_id", "edits", "end_char"])

        found = found.union(id_and_text(docs).mapInArrow(run, columns))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float,
                  item_chars: int = ITEM_CHARS) -> DataFrame:
    """``docs`` without the rows whose own text holds a benchmark item, whatever their ``doc_id``."""
    for shared in _shared_items(benchmark, item_chars):

        def prepare(shared=shared) -> Callable[[pa.Array], np.ndarray]:
            matcher = ItemMatcher(shared.value, edit_share)
            return lambda texts: np.array(
                [next(matcher.find(text), None) is None for text in plain(texts).to_pylist()], bool)

        docs = kept_rows(docs, prepare)
    return docs
