"""Customer history: slowly changing versions, comparison with an earlier load and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.sequences import number_changes
from starmart.operators.star import CUSTOMER_ATTRIBUTES

SCD_ATTRIBUTES: list[str] = ["customer_name", "customer_segment", "churn_flag"]


def scd2_history(valid: DataFrame, attrs: Sequence[str] = SCD_ATTRIBUTES) -> DataFrame:
    """Type 2 versions of each customer's ``attrs`` as seen on its orders in time order.

    A version starts at a customer's first row and wherever the attributes differ from the previous
    row's.  ``valid_to`` is the next version's start, found by joining version ``v + 1`` on
    (customer, version), a unique key, rather than with a window over all of a customer's versions.
    """
    attrs = list(attrs)
    rows = valid.select("customer_id", "order_date", "src_pos", *attrs)
    versioned = number_changes(rows, "customer_id", ["order_date", "src_pos"], attrs)
    first = F.min(F.struct("order_date", "src_pos", *attrs)).alias("_first")
    versions = versioned.groupBy("customer_id", "version").agg(
        first, F.count(F.lit(1)).cast("bigint").alias("rows"))
    versions = versions.select("customer_id", "version", *[F.col(f"_first.{a}").alias(a) for a in attrs],
                               F.col("_first.order_date").alias("valid_from"), "rows")
    nxt = versions.select("customer_id", (F.col("version") - 1).alias("version"),
                          F.col("valid_from").alias("valid_to"))
    out = versions.join(nxt, ["customer_id", "version"], "left")
    return out.select("customer_id", "version", *attrs, "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"), "rows")


def compare_customers(new: DataFrame, prior: DataFrame,
                      attrs: Sequence[str] = CUSTOMER_ATTRIBUTES) -> DataFrame:
    """Status of each customer between a prior load and a new dimension, with changed columns."""
    n = new.select("customer_id", *[F.col(a).alias(f"n_{a}") for a in attrs], F.lit(True).alias("_n"))
    p = prior.select("customer_id", *[F.col(a).cast(new.schema[a].dataType).alias(f"p_{a}")
                                      for a in attrs], F.lit(True).alias("_p"))
    j = n.join(p, "customer_id", "full")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"n_{a}").eqNullSafe(F.col(f"p_{a}")), F.lit(a)) for a in attrs]))
    status = (F.when(F.col("_p").isNull(), "new").when(F.col("_n").isNull(), "absent")
              .when(F.size(diffs) == 0, "unchanged").otherwise("changed"))
    return j.select("customer_id", status.alias("status"),
                    F.when(status == "changed", F.array_sort(diffs))
                    .otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def upsert_customers(new: DataFrame, prior: DataFrame, key: str = "customer_id",
                     recency: str = "last_purchase_date",
                     columns: Sequence[str] = ("customer_id", *CUSTOMER_ATTRIBUTES)) -> DataFrame:
    """Merge by key: the side with the later ``recency`` wins (the new row on ties), whole rows."""
    columns = list(columns)
    n = new.select(F.struct(*[F.col(c) for c in columns]).alias("_new"), F.col(key))
    p = prior.select(F.struct(*[F.col(c).cast(new.schema[c].dataType).alias(c) for c in columns])
                     .alias("_old"), F.col(key))
    j = n.join(p, key, "full")
    take_new = F.col("_old").isNull() | (
        F.col("_new").isNotNull()
        & F.coalesce(F.col(f"_new.{recency}") >= F.col(f"_old.{recency}"), F.lit(True)))
    picked = F.when(take_new, F.col("_new")).otherwise(F.col("_old"))
    return j.select(*[picked[c].alias(c) for c in columns],
                    F.when(take_new, "new").otherwise("prior").alias("source"))
