"""The operators with production settings, each over the whole ``documents`` table of a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    bpe, decontamination, fingerprints, language_model, near_duplicates, quality, resharding, secrets,
    token_counts, token_files, url_filters,
)
from starmart.llm.texts import documents
from starmart.llm.word_ids import tokenizer_path
from starmart.session import shared_dir
from starmart.sources.tables import read_table

# Documents with more tokens than this are flagged.
TOKEN_LIMIT = 512
# Near copies: words per shingle, and bits in which fingerprints may differ.
SHINGLE_WORDS, MAX_BITS = 4, 4
# Fingerprint search: differing bits allowed, and which documents are searched for.  Of texts that share
# four fifths of their runs of five words nine in ten lie within 14 bits; unrelated ones lie 40 or more apart.
SEARCH_BITS, SEARCH_EVERY = 14, 50
SHARDS = 8
# Edits that a leaked benchmark item may have, per character.
EDIT_SHARE = 0.08
# Sites of known use (verdict, host, path), and words in the hosts of other pages that are rarely of any.
SITES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/")]
BLOCKED_WORDS = ["adult", "bet", "bets", "betting", "casino", "escort", "essay-mill", "free-download", "gambling",
                 "jackpot", "lottery", "payday-loan", "pharmacy", "pills", "poker", "porn", "replica", "slots",
                 "spam", "torrent", "viagra", "warez", "xxx"]


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text with the segment-tree BPE and decode it again; digests of both."""
    return bpe.round_trip_digests(documents(spark, folder), tokenizer_path("word_bpe_49k.json"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids as Huffman-coded files and read them back, with start and checksum."""
    path = _new_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), tokenizer_path("word_bpe_49k.json"),
                                  path, end_id=2)
    rows = token_files.with_starts(token_files.read_token_files(spark, path, checksums=True))
    return rows.select("doc_id", "start", "n_tokens", "ids_crc32")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, through a cache of counts that starts empty."""
    counts = token_counts.token_counts(documents(spark, folder),
                                       tokenizer_path("byte_bpe_50k.json"),
                                       _new_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the component of near copies it belongs to."""
    return near_duplicates.duplicate_components(documents(spark, folder), SHINGLE_WORDS, MAX_BITS)


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every text, compare it with an edited text and the next document, and list what is
    near to every 50th document."""
    return fingerprints.fingerprint_report(documents(spark, folder), SEARCH_BITS, SEARCH_EVERY)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into shards of equal bytes, moving as few as possible from the shard that
    their source shares."""
    rows = resharding.balanced_by_bytes(documents(spark, folder), _new_folder(spark, "shards"),
                                        SHARDS, home="source")
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                       "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, if need be with some edits, and where."""
    return decontamination.benchmark_matches(documents(spark, folder),
                                             read_table(spark, folder, "benchmark"), EDIT_SHARE)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by the votes of its nearest labelled neighbours."""
    return quality.quality_scores(documents(spark, folder), read_table(spark, folder, "labels"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text: counts and digest of the fixed patterns' matches, and all spans."""
    found = secrets.secret_spans(documents(spark, folder))
    learned = secrets.LEARNED

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("spans", lambda s: s["kind"] != learned)
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(joined(fixed), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Word-count and attention-model scores of every text, learned from four fifths of them."""
    return language_model.document_scores(documents(spark, folder),
                                          tokenizer_path("word_bpe_49k.json"), end_id=2)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to use each page, by the longest site rule that fits its URL, else by words in its host."""
    rules = url_filters.site_rules(spark, SITES).union(
        url_filters.word_rules(spark, [("block", words) for words in BLOCKED_WORDS]))
    found = url_filters.judged(read_table(spark, folder, "pages"), rules)
    return found.select("page_id", "host", "path", F.when(F.col("is_site"), F.col("rule")).alias("rule"), "verdict",
                        F.when(~F.col("is_site"), F.col("rule")).alias("blocked_word"))
