"""Partner feed files stored one physical line per row: ``(file_name, line_no, line)``.

Each file carries its own header on line 0.  Lines are split with a quote-aware pattern, fields bind
to contract columns by header name, and lines whose field count differs from their header's are
set aside as malformed.  All of it is column expressions; the header table (one row per file) is
joined to the lines behind a size check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.contract import FIELDS, NA_TOKENS
from starmart.operators.joins import join_small

# A comma, then a field that is quoted from end to end, or else everything up to the next comma.  A
# quote inside an unquoted field, as in 5" cable, is an ordinary character.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'


def split_csv_line(line: Column) -> Column:
    """Array of the fields of one CSV line: quoted fields lose their quotes, ``""`` becomes ``"``."""
    cleaned = F.regexp_replace(line, "\r$", "")
    parts = F.regexp_extract_all(F.concat(F.lit(","), cleaned), F.lit(_FIELD), F.lit(1))

    def unquote(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = F.substring(x, F.lit(2), F.length(x) - 2)
        return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(x)

    return F.transform(parts, unquote)


def _headers(feed_lines: DataFrame) -> DataFrame:
    return feed_lines.where(F.col("line_no") == 0).select(
        "file_name", split_csv_line(F.col("line")).alias("header")
    )


@dataclass
class FeedIngest:
    """Result of reading feed files: parsed records, malformed lines and per-file schema drift."""

    records: DataFrame
    malformed: DataFrame
    drift: DataFrame


def parse_feed_lines(feed_lines: DataFrame, fields: Sequence[str] = FIELDS,
                     na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Every data line with its header and split fields, plus a ``well_formed`` flag."""
    headers = _headers(feed_lines)
    data = feed_lines.where(F.col("line_no") > 0).select(
        "file_name", "line_no", "line", split_csv_line(F.col("line")).alias("values")
    )
    joined = join_small(data, headers, ["file_name"], "inner")
    return joined.withColumn("well_formed", F.size("values") == F.size("header"))


def feed_records(parsed: DataFrame, fields: Sequence[str] = FIELDS,
                 na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Well-formed lines bound by header name into the contract fields, as text.

    Empty fields and NA tokens become null; nothing else changes (no stripping, no typing).  A
    contract column absent from a file's header is null on that file's rows.
    """

    def field(name: str) -> Column:
        pos = F.array_position(F.col("header"), F.lit(name))
        value = F.when(pos > 0, F.element_at(F.col("values"), pos.cast("int")))
        return F.when(~value.isin(list(na_tokens)), value).alias(name)

    return parsed.where("well_formed").select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), *[field(f) for f in fields]
    )


def feed_schema_drift(feed_lines: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Per feed file: contract columns missing from its header, extra header names, line counts."""
    contract = F.array(*[F.lit(f) for f in fields])
    headers = _headers(feed_lines).select(
        "file_name",
        F.array_sort(F.array_except(contract, F.col("header"))).alias("missing"),
        F.array_sort(F.array_except(F.col("header"), contract)).alias("extra"),
        F.size("header").alias("_width"),
    )
    data = feed_lines.where(F.col("line_no") > 0).select(
        "file_name", F.size(split_csv_line(F.col("line"))).alias("_n")
    )
    counts = join_small(data, headers.select("file_name", "_width"), ["file_name"], "inner") \
        .groupBy("file_name").agg(
            F.count("*").alias("data_lines"),
            F.count_if(F.col("_n") != F.col("_width")).alias("malformed"),
        )
    return headers.join(counts, "file_name", "left").select(
        "file_name", "missing", "extra",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("malformed", F.lit(0)).cast("bigint").alias("malformed"),
    )


def ingest_feed_lines(feed_lines: DataFrame, fields: Sequence[str] = FIELDS,
                      na_tokens: Sequence[str] = NA_TOKENS) -> FeedIngest:
    """Read partner feed lines into contract records, with malformed lines and drift reported."""
    parsed = parse_feed_lines(feed_lines, fields, na_tokens)
    malformed = parsed.where(~F.col("well_formed")).select(
        "file_name", "line_no", "line", F.size("values").alias("fields"), F.size("header").alias("expected")
    )
    return FeedIngest(feed_records(parsed, fields, na_tokens), malformed,
                      feed_schema_drift(feed_lines, fields))
