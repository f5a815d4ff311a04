"""Document quality by the votes of similar labelled documents.

A text is described by how often each form of word, and of two words in a row, occurs in it: forms
keep marks and letter case but not the letters.  The counts of labelled documents give a
latent-semantic space.  Every document is compared with all labelled vectors, block by block, and
its nearest neighbours vote with their labels, weighted by similarity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import id_and_text, kept_rows, slices, words_of

TERMS = 1024
DIMENSIONS = 48
NEIGHBOURS = 25
# Labelled documents that vote.  They are chosen by a hash of their id and sent to every executor,
# 200 bytes each.
MAX_LABELLED = 8192
# Documents compared with all labelled ones at once.
BLOCK = 128

FORMS = ((re.compile(r"[^\W\d_a-zß-öø-ÿ]+"), "A"), (re.compile(r"[^\W\d_A]+"), "a"),
         (re.compile(r"\d+"), "0"), (re.compile(r"(.)\1+"), r"\1\1"))


def word_form(word: str) -> str:
    """The word with each run of capitals, other letters or digits as one sign."""
    for pattern, sign in FORMS:
        word = pattern.sub(sign, word)
    return word


def _spread(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return ((values ^ (values >> np.uint64(32))) % np.uint64(TERMS)).astype(np.int64)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Damped counts of hashed terms, a row per text; a text without words has zeros."""
    words, starts = words_of(texts)
    coded = words.dictionary_encode()
    forms = np.array([xxhash.xxh64_intdigest(word_form(w)) for w in coded.dictionary.to_pylist()],
                     np.uint64)
    code = coded.indices.to_numpy()
    form = forms[code] if len(code) else np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    same_text = text[1:] == text[:-1]
    repeated = (code[1:] == code[:-1]) & same_text  # the same word twice is a term of its own
    pair = form[1:] * np.uint64(3) + form[:-1] + repeated.astype(np.uint64)
    terms = np.concatenate([_spread(form), _spread(pair)[same_text]])
    rows = np.concatenate([text, text[1:][same_text]])
    counts = np.bincount(rows * TERMS + terms, minlength=len(texts) * TERMS)
    return np.log1p(counts.reshape(len(texts), TERMS)).astype(np.float32)


@dataclass
class NeighbourVote:
    """Labelled vectors in their latent space."""

    weights: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled x dimensions, of length 1
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> NeighbourVote:
        """Space of the strongest directions of the labelled documents' weighted terms."""
        rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0)))
        weighted = counts * rarity
        _, directions = np.linalg.eigh(weighted.T @ weighted)
        weights = (rarity[:, None] * directions[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
        return cls(weights, _unit(counts @ weights), labels.astype(np.float32))

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of the neighbours' similarity that is in favour of label 1; 0.5 without any."""
        vectors = _unit(counts @ self.weights)
        near = min(NEIGHBOURS, len(self.labels))
        out = np.full(len(vectors), 0.5)
        for i in range(0, len(vectors) if near else 0, BLOCK):
            cosine = vectors[i:i + BLOCK] @ self.vectors.T
            nearest = np.argpartition(cosine, -near, axis=1)[:, -near:]
            weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0).astype(np.float64)
            weight += 1e-9
            out[i:i + BLOCK] = (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)
        return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def held_out(parts: int = 3, part: int = 1) -> Column:
    """Whether a document is kept from training; a null id counts as the empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == part


def fit_votes(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> NeighbourVote:
    """Fit on at most ``max_labelled`` labelled documents that aren't held out.

    Several labels of a document are averaged, null ones and those of unknown documents ignored.
    """
    chosen = (labels.where("quality is not null and doc_id is not null").where(~held_out())
              .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.avg("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                counts = term_counts(part.column("text")).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("quality"),
                     pa.array([row.tobytes() for row in counts], pa.binary())],
                    ["doc_id", "quality", "counts"])

    rows = (id_and_text(docs).join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
            .select("doc_id", "quality", "text")
            .mapInArrow(run, "doc_id long, quality double, counts binary").orderBy("doc_id").toArrow())
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float16).astype(np.float32)
    return NeighbourVote.fit(counts.reshape(-1, TERMS), rows["quality"].to_numpy())


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher for label 1) and ``predicted`` (0 or 1).

    Only the text counts for a score.  Empty, null and blank texts get the score of a vector
    without direction: the plain average of some labels.  Without any labels all scores are 0.5.
    Repeated rows and null ids stay; other columns are ignored.
    """
    votes = docs.sparkSession.sparkContext.broadcast(fit_votes(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score = votes.value.score(term_counts(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)],
                                                 ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose own text scores under 0.5, whatever their ``doc_id``."""
    votes = docs.sparkSession.sparkContext.broadcast(fit_votes(docs, labels))
    return kept_rows(docs, lambda: lambda texts: votes.value.score(term_counts(texts)) >= 0.5)
