"""How reported revenue moved after the fact, as late and repeated rows arrived.

The copy of an order that deduplication keeps is the first in file order among those that have arrived,
so it changes only when a row arrives that comes before all earlier ones.  Each such row counts from its
own month until that of the next one.  Revenue known at a month's end is then a running sum of what was
added and taken back, and no month is computed anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import normalize
from starmart.operators import quality
from starmart.operators.insights import month_start
from starmart.operators.star import with_amounts


def kept_spans(raw: DataFrame) -> DataFrame:
    """``src_pos`` of every row that was the kept copy at some month's end, ``since`` that month and
    ``until`` the month when another one took its place (null: it is still kept)."""
    arrived = raw.select(normalize(F.col("order_id")).alias("key"), "src_pos",
                         month_start(F.col("ingest_ts")).alias("month"))
    # One row per order and month, so that even all rows without an order id are few.
    firsts = arrived.groupBy("key", "month").agg(F.min("src_pos").alias("src_pos"))
    by_month = Window.partitionBy("key").orderBy("month")
    earlier = F.min("src_pos").over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    kept = firsts.withColumn("earlier", earlier).where("earlier IS NULL OR src_pos < earlier")
    return kept.select("src_pos", F.col("month").alias("since"), F.lead("month").over(by_month).alias("until"))


def revenue_restatement(raw: DataFrame) -> DataFrame:
    """Orders and net revenue per order month, as known at the end of each month of arrivals.

    ``restated`` is the change since the month before, null where that had no order of this month.
    """
    spans = kept_spans(raw)
    checked = quality.check(raw.repartition("src_pos").join(spans, "src_pos"), keep=["src_pos", "since", "until"])
    valid = with_amounts(checked.where(F.size("errors") == 0))
    # Amounts are whole cents; those beyond a decimal's reach have no cents and are summed apart.
    cents = F.col("net_amount").try_cast("decimal(32,2)")
    beyond = F.when(cents.isNull(), F.col("net_amount"))

    def change(month: str, sign: int) -> DataFrame:
        return valid.where(F.col(month).isNotNull()).select(
            month_start(F.col("date_id")).alias("order_month"), F.col(month).alias("known_month"),
            F.lit(sign).alias("orders"), (cents * sign).alias("cents"), (beyond * sign).alias("beyond"))

    sums = change("since", 1).union(change("until", -1)).groupBy("order_month", "known_month").agg(
        *(F.sum(c).alias(c) for c in ("orders", "cents", "beyond")))
    last = raw.agg(month_start(F.max("ingest_ts"))).first()[0]
    months = sums.groupBy("order_month").agg(F.min("known_month").alias("first")).select(
        "order_month", F.explode(F.sequence("first", F.lit(last), F.expr("interval 1 month"))).alias("known_month"))
    so_far = Window.partitionBy("order_month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, 0)
    total = months.join(sums, ["order_month", "known_month"], "left").select(
        "order_month", "known_month", F.sum("orders").over(so_far).cast("bigint").alias("orders"),
        F.coalesce(F.sum("cents").over(so_far), F.lit(0)).alias("cents"),
        F.coalesce(F.sum("beyond").over(so_far), F.lit(0.0)).alias("beyond")).where("orders > 0")
    before = Window.partitionBy("order_month").orderBy("known_month")
    follows = F.lag("known_month").over(before) == F.add_months("known_month", -1)

    def moved(c: str):
        return (F.col(c) - F.lag(c).over(before)).cast("double")

    return total.select("order_month", "known_month", "orders",
                        (F.col("cents").cast("double") + F.col("beyond")).alias("net_revenue"),
                        F.when(follows, moved("cents") + moved("beyond")).alias("restated"))
