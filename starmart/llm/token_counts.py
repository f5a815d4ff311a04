"""Token counts per document with a cache keyed by digests of content and tokenizer.

Documents join the cache on the digest of their text and of the tokenizer file.  Only distinct
texts without a stored count are encoded; their counts are then added to the cache.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from starmart.llm.texts import id_and_text, segment_sums, slices
from starmart.llm.word_ids import CACHED_WORDS, shipped

LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
# A word with its leading space and common punctuation, perhaps followed by the next line's first.
# The split pattern parts it right there, so the parts can be counted one by one.
PLAIN_CHUNK = re.compile(f"( ?{LETTERS})([.,;:!?]*)(?:\n({LETTERS})([.,;:!?]*))?")
# White space on both sides of a space, or before a last one: the split pattern then looks across.
SPACE = r"\s\x0b\x1c-\x1f\x{85}\p{Z}"
WIDE_SPACE = f"[{SPACE}] ([{SPACE}]|$)"


class ByteLevelCounter:
    """Counts tokens of a byte-level BPE whose words carry their leading space.

    Texts are cut before each space, and a worker counts each distinct chunk once.  Texts in which
    such a cut could change the split, and those that may name special tokens, are encoded whole.
    """

    def __init__(self, tokenizer_json: str, max_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.whole = Tokenizer.from_str(tokenizer_json)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.plain = Tokenizer(self.whole.model)
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.max_words = max_words
        self.chunks: dict[str, int] = {}
        self.parts: dict[str | None, int] = {None: 0, "": 0}

    def _count(self, chunks: list[str]) -> None:
        found = {c: PLAIN_CHUNK.fullmatch(c) for c in chunks}
        new = list({p for m in found.values() if m for p in m.groups()} - self.parts.keys())
        self.parts.update(zip(new, map(len, self.plain.encode_batch_fast(new))))
        line = len(self.plain.encode("\n"))
        self.chunks.update((c, sum(map(self.parts.__getitem__, m.groups()))
                            + line * (m[3] is not None)) for c, m in found.items() if m)
        rest = [c for c, m in found.items() if not m]
        self.chunks.update(zip(rest, map(len, self.whole.encode_batch_fast(
            rest, add_special_tokens=False))))

    def _lengths(self, chunks: list[str]) -> np.ndarray:
        if new := [c for c in chunks if c not in self.chunks]:
            self._count(new)
        return np.fromiter(map(self.chunks.__getitem__, chunks), np.int64, len(chunks))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        if len(self.chunks) + len(self.parts) > self.max_words:
            self.chunks, self.parts = {}, {None: 0, "": 0}
        linked = pc.or_(pc.match_substring_regex(texts, WIDE_SPACE), pc.match_substring(texts, "<|"))
        split = pc.split_pattern(pc.if_else(linked, "", texts), " ")
        starts = split.offsets.to_numpy().astype(np.int64)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        codes = coded.indices.to_numpy()
        starts -= starts[0]
        lengths = self._lengths([" " + w for w in words])[codes]
        first = codes[starts[:-1]]
        distinct, where = np.unique(first, return_inverse=True)
        lengths[starts[:-1]] = self._lengths([words[i] for i in distinct])[where]
        total = segment_sums(lengths, starts)
        whole = np.flatnonzero(linked.to_numpy(zero_copy_only=False))
        total[whole] = [len(e) for e in self.whole.encode_batch_fast(
            texts.take(pa.array(whole)).to_pylist(), add_special_tokens=False)]
        return total


_counters: dict[str, ByteLevelCounter] = {}


def _counter(digest: str, file) -> ByteLevelCounter:
    if digest not in _counters:
        _counters.clear()
        _counters[digest] = ByteLevelCounter(file.value)
    return _counters[digest]


def token_counts(docs: DataFrame, tokenizer: str, cache: str,
                 normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``tokenizer`` is the path of a byte-level tokenizer file, ``cache`` the folder of stored counts,
    which need not exist yet.  ``normalise`` maps the text to what is digested and encoded; it must
    not change counts, so by default it leaves the text as it is.  A null text counts as empty and
    has no tokens; repeated rows and null ids stay.  Other columns are ignored.
    """
    spark = docs.sparkSession
    file = shipped(spark, tokenizer)
    version = hashlib.sha256(file.value.encode()).hexdigest()
    store = f"{cache.rstrip('/')}/tokenizer={version}"
    texts = id_and_text(docs).withColumn("text", normalise(F.col("text"))).select(
        F.coalesce("doc_id", F.lit(-1)).alias("row"), "text",
        F.unhex(F.sha2("text", 256)).alias("content"))
    known = _stored(spark, store)
    # One document of each text without a count stands for it; a join on both columns moves every
    # text once, and spreads the copies of a frequent one.
    misses = (texts.select("row", "content").join(known, "content", "left_anti")
              .groupBy("content").agg(F.min("row").alias("row")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(version, file)
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("content"), pa.array(counter.count(part.column("text")))],
                    ["content", "n_tokens"])

    (texts.join(misses.hint("shuffle_hash"), ["content", "row"], "left_semi")
     .select("content", "text").mapInArrow(run, "content binary, n_tokens long")
     .dropDuplicates(["content"]).write.mode("append").parquet(store))
    keyed = id_and_text(docs).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.unhex(F.sha2(normalise(F.col("text")), 256)).alias("content"))
    return keyed.join(_stored(spark, store), "content").select("doc_id", "n_bytes", "n_tokens")


def _stored(spark, store: str) -> DataFrame:
    """Counts in the cache; none where the folder doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store)
    columns = "content binary, n_tokens long"
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.read.schema(columns).parquet(store)
    return spark.createDataFrame([], columns)
