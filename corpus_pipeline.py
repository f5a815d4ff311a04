"""Prepare a corpus for training: filter, deduplicate, decontaminate, mask secrets and tokenize.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
side tables (``labels``, ``benchmark``).  All but the last return the columns of ``documents``.  Every
row is judged by its own text, also if its ``doc_id`` is null or repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import bpe, decontamination, near_duplicates, quality, queries, secrets
from starmart.llm.texts import documents
from starmart.llm.word_ids import tokenizer_path
from starmart.session import shared_dir
from starmart.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that similar labelled documents vote to be of low quality."""
    return quality.good_documents(docs, read_table(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"),
                                         queries.EDIT_SHARE)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secrets.without_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document that is left."""
    return bpe.encoded(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("secrets", mask_secrets),
    ("token ids", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each written to shared storage and reread."""
    docs = documents(spark, folder)
    base = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
