"""The typed sales contract as one projection of column expressions.

``coerce`` types every field and names the fields that fail to convert; ``check`` adds the list of
every broken rule.  Valid rows are those with no error, rejected rows the others; both come from the
same projection, so a bad row never stops the run.  Callers can add rules as ``(code, Column)``
pairs, where the column is true when the rule is broken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.contract import (
    DATE_FIELDS, FIELDS, MONEY_FIELDS, NON_NEGATIVE_FIELDS, TEXT_FIELDS, WHOLE_FIELDS,
)
from starmart.functions.parse import parse_decimal, parse_timestamp, parse_whole
from starmart.functions.text import normalize
from starmart.operators.dedup import first_positions

# Columns carried from the landing table next to the contract fields.
SOURCE_COLUMNS: list[str] = ["src_pos", "src_file", "src_line", "ingest_ts"]


def _n(f: str) -> str:
    return f"_n_{f}"


# Columns produced per generator: keeps each generated method small enough for the JIT compiler.
_ONCE_CHUNK = 6


def _once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns``, evaluated once per row.

    The values pass through one-row generators, which the optimizer neither inlines into later
    expressions nor pushes filters below; without them every rule would re-expand the stripping
    and parsing of the fields it reads.  A few columns per generator keep each generated method
    small enough to be compiled to machine code.
    """
    items = list(columns.items())
    for start in range(0, len(items), _ONCE_CHUNK):
        row = F.struct(*[c.alias(name) for name, c in items[start:start + _ONCE_CHUNK]])
        df = df.select("*", F.inline(F.array(row)))
    return df


def normalized(df: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Add ``_n_<field>``: the stripped text, null when null, an NA token or blank."""
    return _once(df, {_n(f): normalize(F.col(f)) for f in fields})


def _t(f: str) -> str:
    return f"_t_{f}"


def typed(df: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Add ``_n_<field>`` and ``_t_<field>``, the normalized text and the typed value."""
    n = normalized(df, fields)
    return _once(n, {_t(f): typed_value(f) for f in fields})


def typed_value(f: str) -> Column:
    """Typed value of contract field ``f`` from its normalized text (null when unconvertible)."""
    n = F.col(_n(f))
    if f in DATE_FIELDS:
        return parse_timestamp(n)
    if f in WHOLE_FIELDS:
        return parse_whole(n)
    if f in MONEY_FIELDS:
        return parse_decimal(n)
    return n


def _failed_conversion(f: str) -> Column:
    return F.col(_n(f)).isNotNull() & F.col(_t(f)).isNull()


def contract_errors(extra_rules: Sequence[tuple[str, Column]] = ()) -> Column:
    """Sorted array of every broken rule code, over the ``_n_*`` and ``_t_*`` columns of ``typed``.

    Codes: ``missing:F``, ``type:F``, ``negative:F``, ``quantity_not_positive``,
    ``first_after_last`` and ``order_before_first``; the date-order rules apply only when both dates
    parse.
    """
    rules: list[tuple[str, Column]] = []
    for f in FIELDS:
        n = F.col(_n(f))
        if f in TEXT_FIELDS or f in DATE_FIELDS or f in WHOLE_FIELDS:
            rules.append((f"missing:{f}", n.isNull()))
        if f in DATE_FIELDS or f in WHOLE_FIELDS or f in MONEY_FIELDS:
            rules.append((f"type:{f}", _failed_conversion(f)))
    for f in NON_NEGATIVE_FIELDS:
        rules.append((f"negative:{f}", F.coalesce(F.col(_t(f)) < 0, F.lit(False))))
    rules.append(("quantity_not_positive", F.coalesce(F.col(_t("quantity")) <= 0, F.lit(False))))
    first, last, order = (F.col(_t(f)) for f in DATE_FIELDS)
    rules.append(("first_after_last", F.coalesce(first > last, F.lit(False))))
    rules.append(("order_before_first", F.coalesce(order < first, F.lit(False))))
    rules.extend(extra_rules)
    flagged = F.array(*[F.when(cond, F.lit(code)) for code, cond in rules])
    return F.array_sort(F.array_compact(flagged))


def failed_fields() -> Column:
    """Sorted names of the fields that were present but did not convert to their type."""
    convertible = [f for f in FIELDS if f in DATE_FIELDS or f in WHOLE_FIELDS or f in MONEY_FIELDS]
    flagged = F.array(*[F.when(_failed_conversion(f), F.lit(f)) for f in convertible])
    return F.array_sort(F.array_compact(flagged))


def coerce(kept: DataFrame, keep: Sequence[str] = ("src_pos",)) -> DataFrame:
    """Type the 25 contract fields of each row; ``failed`` lists present fields that did not convert."""
    t = typed(kept)
    return t.select(*keep, *[F.col(_t(f)).alias(f) for f in FIELDS],
                    failed_fields().alias("failed"))


def check(kept: DataFrame, keep: Sequence[str] = SOURCE_COLUMNS,
          extra_rules: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """Typed fields plus ``errors`` and the raw stripped ``order_id`` text for every row of ``kept``."""
    t = typed(kept)
    return t.select(
        *[c for c in keep if c in kept.columns],
        *[F.col(_t(f)).alias(f) for f in FIELDS],
        contract_errors(extra_rules).alias("errors"),
    )


def with_raw_rejects(rows: DataFrame, keep: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """``check`` plus ``raw``, the unchanged contract fields of the rows that break a rule."""
    checked = check(rows.withColumn("raw", F.struct(*FIELDS)), [*keep, "raw"])
    return checked.withColumn("raw", F.when(F.size("errors") > 0, F.col("raw")))


def validated(raw: DataFrame, extra_rules: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """The first row in file order of every order id, checked.

    Rows are checked where they are read.  So what is shuffled to find the first copies are only the columns
    that the caller goes on with.
    """
    return keep_firsts(check(raw, extra_rules=extra_rules), raw)


def keep_firsts(checked: DataFrame, raw: DataFrame) -> DataFrame:
    """The rows of ``checked`` that come first in file order for their order id in ``raw``."""
    return checked.join(first_positions(raw).select("src_pos"), "src_pos")


def valid_rows(checked: DataFrame) -> DataFrame:
    """Rows with no broken rule: ``src_pos`` and the 25 typed fields."""
    return checked.where(F.size("errors") == 0).select("src_pos", *FIELDS)


def rejected_rows(checked: DataFrame) -> DataFrame:
    """Rows with at least one broken rule: position, file, stripped order id and the sorted codes."""
    return checked.where(F.size("errors") > 0).select("src_pos", "src_file", "order_id", "errors")


def clean_sales(raw: DataFrame) -> DataFrame:
    """Deduplicated rows of ``raw`` that pass the contract, typed and stripped."""
    return valid_rows(validated(raw))


def reject_count(checked: DataFrame) -> DataFrame:
    """One row: ``rejected`` rows (not rules), ``kept`` rows and ``valid`` = kept − rejected."""
    return checked.agg(
        F.count_if(F.size("errors") > 0).cast("bigint").alias("rejected"),
        F.count(F.lit(1)).cast("bigint").alias("kept"),
    ).select("rejected", "kept", (F.col("kept") - F.col("rejected")).alias("valid"))


def reject_reason_counts(checked: DataFrame) -> DataFrame:
    """Rejected rows per rule code, and their share of the kept rows."""
    per_code = (checked.where(F.size("errors") > 0)
                .select(F.explode("errors").alias("error"))
                .groupBy("error").agg(F.count(F.lit(1)).alias("rows")))
    kept = checked.agg(F.count(F.lit(1))).scalar()
    return per_code.select("error", "rows", (F.col("rows") / kept).alias("share"))


def reject_sample(checked: DataFrame, n: int = 20, seed: int = 17) -> DataFrame:
    """Up to ``n`` rejected rows per rule code, picked at random with no preference for file order.

    Each row gets a pseudo-random score from a hash of its position; per code the ``n`` lowest
    scores win.  The window is split by code and a hash bucket, and each bucket keeps only its own
    ``n`` best before the final pick, so a code that covers most rejects never lands whole in one
    task.
    """
    exploded = checked.where(F.size("errors") > 0).select(
        F.explode("errors").alias("error"), "src_pos", "order_id", "src_file"
    )
    from pyspark.sql import Window

    scored = exploded.withColumn("_score", F.xxhash64(F.col("src_pos"), F.lit(seed)))
    scored = scored.withColumn("_bucket", F.pmod(F.col("_score"), F.lit(64)))
    local = Window.partitionBy("error", "_bucket").orderBy("_score", "src_pos")
    pre = scored.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= n)
    final = Window.partitionBy("error").orderBy("_score", "src_pos")
    return (pre.withColumn("_r", F.row_number().over(final)).where(F.col("_r") <= n)
            .select("error", "src_pos", "order_id", "src_file"))
