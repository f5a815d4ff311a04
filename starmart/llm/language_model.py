"""Scores of documents under language models learned from part of the corpus.

The plain score comes from word counts over all training documents.  Each executor holds the
frequent words' counts, a table of bounded size; occurrences of the other words are joined with the
full counts.  The second score is that of a causal attention model over subword ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.attention import (
    BATCH, CLASSES, RATE, STEPS, WINDOW, AttentionModel, class_ids, class_pairs, first_weights,
    group_ids, neighbour_codes, profile_columns, trained,
)
from starmart.llm.quality import held_out
from starmart.llm.texts import id_and_text, reuse_memory, segment_sums, staged
from starmart.llm.token_files import forget_words, id_counts, id_runs, ids_and_words

# Words whose counts every executor holds, 16 bytes each.
SHARED_WORDS = 1_000_000
# Rounds in which the network learns, each from its own part of the training documents.
ROUNDS = 4
# Tasks that add up the weights of a round, and neighbours that a task counts at once.
SUMMED, CODES = 16, 4_000_000
# Text a worker holds in work arrays at once, beside the counts and the model.
SLICE_BYTES = 2_000_000
# Texts of one scoring or training step, and texts whose words are counted at once.
SCORED_TEXTS, COUNTED_TEXTS = 500, 2_000


def _word_codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, each word's place among them, and where texts begin."""
    raw = batch.column("words").to_pylist()
    coded = pa.array(np.frombuffer(b"".join(raw), np.int64)).dictionary_encode()
    starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))]) // 8
    return coded.dictionary.to_numpy(), coded.indices.to_numpy(), starts


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n``, how often it occurs in the column ``words`` of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()  # all texts are encoded by now
        for batch in batches:
            for i in range(0, batch.num_rows, COUNTED_TEXTS):
                hashes, code, _ = _word_codes(batch.slice(i, COUNTED_TEXTS))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), pa.array(np.bincount(code, minlength=len(hashes)))], ["word", "n"])

    return texts.select("words").mapInArrow(run, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def _frequent(counts: DataFrame, most: int) -> int:
    """Least count that at most ``most`` words reach."""
    total = 0
    # Distinct counts are few: their sum is the corpus size at most.
    for n, words in sorted(counts.groupBy("n").count().collect(), reverse=True):
        total += words
        if total > most:
            return n + 1
    return 1


def plain_scores(texts: DataFrame, training: DataFrame) -> DataFrame:
    """``key``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` per distinct ``key``.

    ``texts`` has ``key`` and the hashes of its ``words``, and rows of one key have the same words.

    Tokens are lower-cased words and one end per text.  A token that occurs c times among the N
    training tokens, V of them distinct, scores log10((c + 0.5) / (N + 0.5 (V + 1))).
    """
    spark = texts.sparkSession
    counts = staged(word_counts(training), "word-counts")
    ends = training.count()
    n, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    n, distinct = n + ends, distinct + (ends > 0)
    floor = math.log10(n + 0.5 * (distinct + 1))
    least = _frequent(counts, SHARED_WORDS)
    table = counts.where(F.col("n") >= least).toArrow().sort_by("word")
    shared = spark.sparkContext.broadcast((table["word"].to_numpy(), table["n"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, known = shared.value
        for batch in batches:
            for i in range(0, batch.num_rows, COUNTED_TEXTS):
                part = batch.slice(i, COUNTED_TEXTS)
                hashes, code, starts = _word_codes(part)
                at = np.minimum(np.searchsorted(words, hashes), max(0, len(words) - 1))
                held = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
                score = np.where(held, np.log10(known[at] + 0.5), 0) if len(words) else held * 0.0
                found = held[code]
                rare = np.flatnonzero(~found)
                offsets = np.searchsorted(rare, starts)
                yield pa.RecordBatch.from_arrays([
                    part.column("key"), pa.array(np.diff(starts) + 1),
                    pa.array(segment_sums(found, starts)),
                    pa.array(segment_sums(score[code], starts).astype(np.float64)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[code[rare]])),
                ], ["key", "n_tokens", "n_shared", "shared_score", "rare"])

    rows = staged(texts.select("key", "words").mapInArrow(
        run, "key long, n_tokens long, n_shared long, shared_score double, rare array<long>"), "words").dropDuplicates(["key"])
    rare = (rows.select("key", F.explode("rare").alias("word")).groupBy("key", "word")
            .agg(F.count(F.lit(1)).alias("times"))
            .join(counts.where(F.col("n") < least), "word", "left")
            .groupBy("key").agg(
                F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_rare"),
                F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_score")))
    none = F.lit(0)
    return rows.drop("rare").join(rare, "key", "left").select(
        "key", "n_tokens",
        (F.col("n_shared") + F.coalesce("n_rare", none) + int(ends > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("shared_score") + F.coalesce("rare_score", none) + math.log10(ends + 0.5)
         - F.col("n_tokens") * floor).alias("base_score"))


def _pair_counts(tokens: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each pair code of two neighbouring classes occurs in all rows of ``tokens``.

    Every task sums in one table, whose size the number of classes sets.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(classes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + 1) * CLASSES, np.int64)
        for batch in batches:
            ids, starts = id_runs(batch)
            np.add.at(total, class_pairs(shared.value[ids], starts), 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    found = tokens.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((CLASSES + 1) * CLASSES, np.int64)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    return counts


def _groups(tokens: DataFrame, counts: np.ndarray) -> np.ndarray:
    """Group of every id by its neighbours in all rows of ``tokens``.

    Tasks add up the pairs of ``CODES`` neighbours at a time, and Spark adds up the rest.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(profile_columns(counts))

    def summed(codes: list[np.ndarray]) -> pa.RecordBatch:
        seen, times = np.unique(np.concatenate(codes), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(seen), pa.array(times)], ["code", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()  # all texts are encoded by now
        held: list[np.ndarray] = []
        for batch in batches:
            for i in range(0, batch.num_rows, SCORED_TEXTS):
                part = id_runs(batch.slice(i, SCORED_TEXTS))
                held.append(neighbour_codes(*part, shared.value).astype(np.int32))
                if sum(map(len, held)) >= CODES:
                    yield summed(held)
                    held = []
        if held:
            yield summed(held)

    found = tokens.mapInArrow(run, "code int, n long").groupBy("code").agg(
        F.sum("n").cast("float").alias("n")).toArrow()
    return group_ids(found["code"].to_numpy(), found["n"].to_numpy(), counts)


def _learned_weights(tokens: DataFrame, n_tokens: int, classes: np.ndarray, group_of: np.ndarray
                     ) -> dict[str, np.ndarray]:
    """Weights of the network after it has learned from all rows of ``tokens``."""
    spark = tokens.sparkSession
    weights = first_weights()
    shapes = {k: w.shape for k, w in weights.items()}
    repeats = min(STEPS // ROUNDS, math.ceil(STEPS * BATCH * WINDOW / max(1, n_tokens)))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, windows = 0.0, 0
        for batch in batches:
            for n, raw in zip(*(batch.column(c).to_pylist() for c in ("windows", "weights"))):
                total, windows = total + np.frombuffer(raw, np.float64), windows + n
        if windows:
            yield pa.RecordBatch.from_arrays([pa.array([windows]), pa.array([total.tobytes()])],
                                             ["windows", "weights"])

    for number in range(ROUNDS):
        shared = spark.sparkContext.broadcast((weights, classes, group_of))
        rate = RATE * (1 - number / ROUNDS)

        def run(batches: Iterator[pa.RecordBatch], shared=shared, rate=rate) -> Iterator[pa.RecordBatch]:
            reuse_memory()
            start, class_of, groups = shared.value

            def texts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for batch in batches:
                    for i in range(0, batch.num_rows, SCORED_TEXTS):
                        ids, starts = id_runs(batch.slice(i, SCORED_TEXTS))
                        yield class_of[ids], starts

            own, windows = trained(start, texts(), groups, rate, repeats)
            if windows:
                flat = np.concatenate([own[k].ravel() for k in shapes]).astype(np.float64) * windows
                yield pa.RecordBatch.from_arrays([pa.array([windows]), pa.array([flat.tobytes()])],
                                                 ["windows", "weights"])

        columns = "windows long, weights binary"
        sums = (tokens.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == number).mapInArrow(run, columns)
                .repartition(SUMMED).mapInArrow(summed, columns).collect())
        if sums:
            mean = sum(np.frombuffer(r.weights, np.float64) for r in sums) / sum(r.windows for r in sums)
            cuts = np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
            weights = {k: part.reshape(shapes[k]).astype(np.float32)
                       for k, part in zip(shapes, np.split(mean, cuts))}
    return weights


def attention_scores(texts: DataFrame, trains: str) -> DataFrame:
    """``key`` and ``score``, the log10 probability of each text's ``ids`` under a model learned from the
    rows in which the column ``trains`` is true."""
    spark = texts.sparkSession
    tokens = texts.select(F.col("key").alias("doc_id"), "width", "ids", trains)
    training, others = (tokens.where(rows).drop(trains) for rows in (F.col(trains), ~F.col(trains)))
    counts = id_counts(training)
    vocabulary = max(len(counts), len(id_counts(others)))
    counts = np.pad(counts, (0, vocabulary - len(counts)))
    classes, group_of = class_ids(_groups(training, counts), counts)
    weights = _learned_weights(training, int(counts.sum()), classes, group_of)
    model = spark.sparkContext.broadcast(AttentionModel.fit(
        weights, counts, classes, group_of, _pair_counts(training, classes)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()  # all texts are encoded by now
        reuse_memory()
        for batch in batches:
            for i in range(0, batch.num_rows, SCORED_TEXTS):
                part = batch.slice(i, SCORED_TEXTS)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(model.value.score(*id_runs(part)))],
                    ["key", "score"])

    # Stored, as a join may read its smaller side more than once.
    return staged(tokens.drop(trains).mapInArrow(run, "key long, score double"), "model-scores")


def document_scores(docs: DataFrame, tokenizer: str, end_id: int, parts: int = 5, part: int = 1
                    ) -> DataFrame:
    """Both scores of every document, learned from those whose id isn't in the held-out part.

    Null and empty texts consist of their end.  Equal rows get equal scores; null ids stay.  Without
    training documents the plain score treats all words as unknown.  Other columns are ignored.
    """
    rows = id_and_text(docs).select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"),
                                    (~held_out(parts, part)).alias("trains"))
    # Texts are read here only.
    coded = staged(ids_and_words(rows, tokenizer, end_id, SLICE_BYTES), "coded-texts")
    plain = plain_scores(coded, coded.where("trains"))
    model = attention_scores(coded, "trains")
    scores = plain.join(model.dropDuplicates(["key"]), "key")
    return coded.select("doc_id", "key", (~F.col("trains")).alias("held_out")).join(scores, "key").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
