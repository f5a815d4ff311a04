"""Business questions answered over the valid orders.

Every function takes the valid orders with ``gross_amount``, ``net_amount`` and ``date_id`` (see
``star.with_amounts``).  Sums skip null amounts and are 0 when every amount is null.  Aggregations
run before any window, so windows only see one row per group (channel, month, category, ...), never
the orders themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from starmart.session import stored

EXACT = "decimal(24,4)"

# Sums per customer that one task forms all subsets of the dashboard's dimensions from.
CUBE_ROWS_PER_TASK = 100_000


def _exact(c: str) -> Column:
    # Sums of doubles depend on the order of rows; sums of decimals don't, so equal totals tie and
    # amounts that cancel out leave 0.
    return F.sum(F.col(c).try_cast(EXACT))


def _beyond(c: str) -> Column:
    """Sum of the amounts that a decimal can't hold, which have no cents anyway."""
    return F.sum(F.when(F.col(c).try_cast(EXACT).isNull(), F.col(c)))


def revenue_sum(c: str = "net_amount") -> Column:
    """Exact sum that skips nulls and is 0 when every value is null."""
    return F.coalesce(_exact(c).cast("double"), F.lit(0.0)) + F.coalesce(_beyond(c), F.lit(0.0))


def total_over(c: str, window: WindowSpec) -> Column:
    """Exact total of ``c`` over a window."""
    exact, beyond = _exact(c).over(window).cast("double"), _beyond(c).over(window)
    return F.coalesce(exact + beyond, exact, beyond)


def orders_count() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(c), "month")


def revenue_by_channel(orders: DataFrame) -> DataFrame:
    """Orders and net revenue per sales channel, ranked by revenue (ties share a rank)."""
    per = orders.groupBy("sales_channel").agg(orders_count().alias("orders"),
                                              revenue_sum().alias("net_revenue"))
    # One row per channel: the global ordering window sees only the channels.
    ranked = per.withColumn("rank", F.rank().over(Window.orderBy(F.desc("net_revenue"))))
    return ranked.select("sales_channel", "orders", "net_revenue", F.col("rank").cast("int"))


def dashboard_cube(orders: DataFrame) -> DataFrame:
    """Orders, customers and revenue for every subset of month, channel, region and category.

    A dimension that a row sums over is null.  Orders are first summed per customer.  A customer's sums then
    lie in one task, which forms all subsets from them, so only their totals are shuffled; the number of tasks
    grows with the sums, which bounds the memory of each.
    """
    dims = ["month", "sales_channel", "region", "category"]
    per = orders.groupBy(month_start(F.col("date_id")).alias("month"), *dims[1:], "customer_id").agg(
        orders_count().alias("orders"), revenue_sum("gross_amount").alias("gross"),
        revenue_sum("net_amount").alias("net"))
    per = stored(per)
    tasks = math.ceil(per.count() / CUBE_ROWS_PER_TASK) or 1
    subsets = F.array(*[F.struct(F.lit(i).alias("subset"), *[
        (F.col(d) if i >> bit & 1 else F.lit(None).cast(per.schema[d].dataType)).alias(d)
        for bit, d in enumerate(dims)]) for i in range(2 ** len(dims))])
    measures = ["orders", "gross", "net"]
    of_customer = per.repartition(tasks, "customer_id").select("customer_id", *measures, F.inline(subsets)).groupBy(
        "customer_id", "subset", *dims).agg(F.sum("orders").alias("orders"), *[
            revenue_sum(c).alias(c) for c in measures[1:]])
    return of_customer.groupBy("subset", *dims).agg(
        F.sum("orders").alias("orders"), F.count("customer_id").alias("customers"),
        revenue_sum("gross").alias("gross_revenue"), revenue_sum("net").alias("net_revenue")).drop("subset")


def discount_volume_response(orders: DataFrame) -> DataFrame:
    """Units and net revenue per discounted order against undiscounted orders of the same products.

    Both sides are summed per product before they meet.  Products never sold without a discount have
    nothing to compare with and are left out.
    """
    priced = orders.where(F.col("net_amount").isNotNull())
    sums = [orders_count().alias("n"), F.sum("quantity").alias("units"), revenue_sum().alias("net")]
    base = priced.where(F.col("discount_pct") == 0).groupBy("product_id").agg(*sums).select(
        "product_id", (F.col("units") / F.col("n")).alias("base_units"),
        (F.col("net") / F.col("n")).alias("base_net"))
    sold = priced.where(F.col("discount_pct") > 0).groupBy("category", "discount_pct", "product_id").agg(*sums)
    n = F.sum("n")
    per = sold.join(base, "product_id").groupBy("category", "discount_pct").agg(
        n.alias("orders"), (F.sum("units") / n).alias("avg_quantity"),
        (F.sum(F.col("n") * F.col("base_units")) / n).alias("expected_quantity"),
        (F.sum("net").cast("double") / n).alias("avg_net"),
        (F.sum(F.col("n") * F.col("base_net")) / n).alias("expected_net"))

    def ratio(own: str, expected: str) -> Column:
        return F.when(F.col(expected) != 0, F.col(own) / F.col(expected))

    return per.select(
        "category", "discount_pct", "orders", "avg_quantity", "expected_quantity",
        ratio("avg_quantity", "expected_quantity").alias("quantity_ratio"), "avg_net", "expected_net",
        ratio("avg_net", "expected_net").alias("net_ratio"))


def region_rep_performance(orders: DataFrame) -> DataFrame:
    """Net revenue per (representative, region), its share and rank within the representative."""
    per = orders.groupBy("sales_rep", "region").agg(orders_count().alias("orders"),
                                                    revenue_sum().alias("net_revenue"))
    rep = Window.partitionBy("sales_rep")
    total = total_over("net_revenue", rep)
    return per.select(
        "sales_rep", "region", "orders", "net_revenue",
        F.when(total != 0, F.col("net_revenue") / total).alias("share"),
        F.rank().over(rep.orderBy(F.desc("net_revenue"))).cast("int").alias("rank_in_rep"),
    )


def discount_impact(orders: DataFrame) -> DataFrame:
    """Gross, net, discounted amount and share per category, over orders with both amounts."""
    both = orders.where(F.col("gross_amount").isNotNull() & F.col("net_amount").isNotNull())
    per = both.groupBy("category").agg(
        orders_count().alias("orders"),
        F.count_if(F.col("discount_pct") > 0).cast("bigint").alias("discounted_orders"),
        revenue_sum("gross_amount").alias("gross"),
        revenue_sum("net_amount").alias("net"),
        F.avg("discount_pct").alias("avg_discount_pct"),
    )
    discount = F.col("gross") - F.col("net")
    return per.select(
        "category", "orders", "discounted_orders", "gross", "net", discount.alias("discount"),
        F.when(F.col("gross") != 0, discount / F.col("gross")).alias("discount_share"),
        "avg_discount_pct",
    )


def customer_rfm(orders: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    per = stored(orders.groupBy("customer_id").agg(
        F.min("date_id").alias("first_order"), F.max("date_id").alias("last_order"),
        orders_count().alias("frequency"), revenue_sum().alias("monetary"),
    ))
    return per.select(
        "customer_id", "first_order", "last_order",
        F.datediff(per.agg(F.max("last_order")).scalar(), "last_order").alias("recency_days"),
        "frequency", "monetary", (F.col("monetary") / F.col("frequency")).alias("avg_order_value"),
    )


def churn_risk(orders: DataFrame, customers: DataFrame, k: int = 100) -> DataFrame:
    """The first ``k`` customers by churn flag, inactivity, revenue and id."""
    rfm = customer_rfm(orders)
    flags = customers.select("customer_id", "churn_flag")
    joined = rfm.join(flags, "customer_id", "left")
    order = [F.desc_nulls_last("churn_flag"), F.desc("recency_days"), F.desc("monetary"),
             F.asc("customer_id")]
    # Top-k keeps k rows per partition before the merge; the numbering then sees k rows.
    top = joined.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("risk_rank"),
        "customer_id", "churn_flag", F.col("recency_days").alias("days_inactive"),
        F.col("monetary").alias("net_revenue"), F.col("frequency").alias("orders"),
        "last_order",
    )


def sales_trend(orders: DataFrame) -> DataFrame:
    """Orders and net revenue per year, quarter and month, with change from the previous period."""
    d = orders.select(F.year("date_id").alias("year"), F.quarter("date_id").alias("quarter"),
                      F.month("date_id").alias("month"), "net_amount")
    rolled = d.rollup("year", "quarter", "month").agg(
        orders_count().alias("orders"), revenue_sum().alias("net_revenue"),
        F.grouping_id().alias("_g"),
    )
    level = (F.when(F.col("_g") == 3, "year").when(F.col("_g") == 1, "quarter")
             .when(F.col("_g") == 0, "month"))
    levels = rolled.where(F.col("_g").isin(0, 1, 3)).withColumn("level", level)
    w = Window.partitionBy("level").orderBy("year", "quarter", "month")
    prev = F.lag("net_revenue").over(w)
    return levels.select(
        "level", F.col("year").cast("int"), F.col("quarter").cast("int"),
        F.col("month").cast("int"), "orders", "net_revenue", prev.alias("prev_net_revenue"),
        (F.col("net_revenue") - prev).alias("change"),
    )


def monthly_active_customers(orders: DataFrame) -> DataFrame:
    """Distinct active customers, new customers and orders per month."""
    monthly = orders.select("customer_id", month_start(F.col("date_id")).alias("month"))
    firsts = monthly.groupBy("customer_id").agg(F.min("month").alias("month"))
    new = firsts.groupBy("month").agg(F.count(F.lit(1)).cast("bigint").alias("new_customers"))
    active = monthly.groupBy("month").agg(
        F.count_distinct("customer_id").cast("bigint").alias("active_customers"),
        orders_count().alias("orders"),
    )
    return active.join(new, "month", "left").select(
        "month", "active_customers",
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"), "orders",
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each monthly first-order cohort active in each later month, zeros included."""
    activity = stored(orders.select("customer_id", month_start(F.col("date_id")).alias("month")).distinct())
    cohorts = activity.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    offsets = activity.join(cohorts, "customer_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("offset"),
    )
    active = offsets.groupBy("cohort_month", "offset").agg(
        F.count(F.lit(1)).cast("bigint").alias("active"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    last = activity.agg(F.max("month")).scalar()
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort_month").cast("int")))
        .alias("offset"),
    )
    out = grid.join(active, ["cohort_month", "offset"], "left")
    active_col = F.coalesce("active", F.lit(0)).cast("bigint")
    return out.select("cohort_month", F.col("offset").cast("int"), "cohort_size",
                      active_col.alias("active"),
                      (active_col / F.col("cohort_size")).alias("retention"))


def new_vs_returning_revenue(orders: DataFrame) -> DataFrame:
    """Monthly orders and net revenue per customer type, with the share of the month's revenue."""
    per = orders.groupBy(month_start(F.col("date_id")).alias("month"), "customer_type").agg(
        orders_count().alias("orders"), revenue_sum().alias("net_revenue"))
    total = total_over("net_revenue", Window.partitionBy("month"))
    return per.select("month", "customer_type", "orders", "net_revenue",
                      F.when(total != 0, F.col("net_revenue") / total).alias("share"))


def payment_mix_by_region(orders: DataFrame) -> DataFrame:
    """Each payment method's share of each region's orders."""
    per = orders.groupBy("region", "payment_method").agg(
        orders_count().alias("orders"), revenue_sum().alias("net_revenue"))
    total = F.sum("orders").over(Window.partitionBy("region"))
    return per.select("region", "payment_method", "orders", "net_revenue",
                      (F.col("orders") / total).alias("order_share"))


def category_yoy_growth(orders: DataFrame) -> DataFrame:
    """Net revenue per category and year against the same category's previous calendar year."""
    per = orders.groupBy("category", F.year("date_id").cast("int").alias("year")).agg(
        orders_count().alias("orders"), revenue_sum().alias("net_revenue"))
    prev = per.select("category", (F.col("year") + 1).alias("year"),
                      F.col("net_revenue").alias("prev_year_revenue"))
    out = per.join(prev, ["category", "year"], "left")
    growth = F.when(F.col("prev_year_revenue") != 0,
                    (F.col("net_revenue") - F.col("prev_year_revenue")) / F.col("prev_year_revenue"))
    return out.select("category", "year", "orders", "net_revenue", "prev_year_revenue",
                      growth.alias("growth"))


def contribution_margin_by_category(orders: DataFrame) -> DataFrame:
    """Net revenue minus operating expenses per category and year."""
    both = orders.where(F.col("net_amount").isNotNull() & F.col("operating_expenses").isNotNull())
    per = both.groupBy("category", F.year("date_id").cast("int").alias("year")).agg(
        orders_count().alias("orders"), revenue_sum().alias("net_revenue"),
        revenue_sum("operating_expenses").alias("operating_expenses"))
    margin = F.col("net_revenue") - F.col("operating_expenses")
    return per.select("category", "year", "orders", "net_revenue", "operating_expenses",
                      margin.alias("margin"),
                      F.when(F.col("net_revenue") != 0, margin / F.col("net_revenue"))
                      .alias("margin_share"))


def top_products_by_category(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest net revenue in each category."""
    per = orders.groupBy("category", "product_id").agg(
        orders_count().alias("orders"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint")
        .alias("units"), revenue_sum().alias("net_revenue"))
    w = Window.partitionBy("category").orderBy(F.desc("net_revenue"), F.asc("product_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category", F.col("rank").cast("int"), "product_id", "orders", "units",
                         "net_revenue")


def daily_revenue(orders: DataFrame, group: str = "sales_channel") -> DataFrame:
    """Per group and calendar day, from the group's first to last order day, zeros included."""
    per = orders.groupBy(group, F.col("date_id").alias("day")).agg(
        orders_count().alias("orders"), revenue_sum().alias("net_revenue"))
    spans = per.groupBy(group).agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
    days = spans.select(group, F.explode(F.sequence("_a", "_b")).alias("day"))
    out = days.join(per, [group, "day"], "left")
    return out.select(group, "day", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                      F.coalesce("net_revenue", F.lit(0.0)).alias("net_revenue"))


def daily_revenue_rolling(orders: DataFrame) -> DataFrame:
    """Daily net revenue per channel with the sum over that day and the six days before it."""
    series = daily_revenue(orders)
    w = Window.partitionBy("sales_channel").orderBy("day").rowsBetween(-6, 0)
    return series.select("sales_channel", "day", "orders", "net_revenue",
                         F.sum("net_revenue").over(w).alias("rolling_7d"))


def revenue_anomalies(orders: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose net revenue is at least ``threshold`` deviations from the previous 28 days."""
    series = daily_revenue(orders)
    w = Window.partitionBy("sales_channel").orderBy("day").rowsBetween(-window_days, -1)
    stats = series.select(
        "sales_channel", "day", "net_revenue",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("net_revenue").over(w).alias("mean_28d"),
        F.stddev_samp("net_revenue").over(w).alias("stddev_28d"),
    )
    z = (F.col("net_revenue") - F.col("mean_28d")) / F.col("stddev_28d")
    return (stats.where((F.col("_n") == window_days) & (F.col("stddev_28d") > 0))
            .withColumn("z", z).where(F.abs("z") >= threshold)
            .select("sales_channel", "day", "net_revenue", "mean_28d", "stddev_28d", "z"))


def purchase_date_consistency(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose declared first or last purchase disagrees with their observed orders."""
    observed = orders.groupBy("customer_id").agg(
        F.min("date_id").alias("observed_first"), F.max("date_id").alias("observed_last"))
    declared = customers.select("customer_id",
                                F.col("first_purchase_date").alias("declared_first"),
                                F.col("last_purchase_date").alias("declared_last"))
    j = declared.join(observed, "customer_id")
    return j.where((F.col("declared_first") != F.col("observed_first"))
                   | (F.col("declared_last") < F.col("observed_last"))).select(
        "customer_id", "declared_first", "observed_first", "declared_last", "observed_last",
        F.datediff("declared_first", "observed_first").alias("first_gap_days"),
        F.datediff("declared_last", "observed_last").alias("last_gap_days"),
    )


def product_description_conflicts(valid: DataFrame) -> DataFrame:
    """Products seen with more than one description, one row per variant with its frequency."""
    variants = valid.groupBy("product_id", "product_name", "category", "sub_category", "brand").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.min("src_pos").alias("first_src_pos"))
    n = Window.partitionBy("product_id")
    return (variants.withColumn("_v", F.count(F.lit(1)).over(n)).where(F.col("_v") > 1)
            .drop("_v"))


def customer_id_variants(raw: DataFrame) -> DataFrame:
    """Customer ids that differ only in letter case: the upper-cased form and its spellings."""
    from starmart.functions.text import normalize

    ids = raw.select(normalize(F.col("customer_id")).alias("_id")).where(F.col("_id").isNotNull())
    per_spelling = ids.groupBy("_id").agg(F.count(F.lit(1)).alias("_rows"))
    groups = per_spelling.groupBy(F.upper("_id").alias("canonical")).agg(
        F.array_sort(F.collect_list("_id")).alias("variants"),
        F.sum("_rows").cast("bigint").alias("rows"))
    return groups.where(F.size("variants") > 1)


def order_value_percentiles(orders: DataFrame, group: str = "customer_segment") -> DataFrame:
    """Count, mean and interpolated quartiles and 90th percentile of order net amounts per group."""
    from starmart.operators.quantiles import quantile_columns

    amounts = orders.where(F.col("net_amount").isNotNull())
    stats = amounts.groupBy(group).agg(orders_count().alias("orders"),
                                       F.avg("net_amount").alias("mean"))
    q = quantile_columns(amounts, [group], "net_amount",
                         {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9})
    return stats.join(q, group).select(group, "orders", "mean", "p25", "p50", "p75", "p90")


def revenue_change_drivers(orders: DataFrame) -> DataFrame:
    """Why each category's net revenue changed against the same quarter a year earlier.

    Products sold in only one of both quarters are new or dropped.  For the others, volume is what the change
    in units would bring at last year's net revenue a unit, price what the gross revenue a unit adds to that,
    and discount the rest.  The five parts add up to the change.
    """
    def cents(c: Column) -> Column:
        return F.round(F.coalesce(F.sum(c), F.lit(0.0)), 6)

    key = ["category", "quarter", "product_id"]
    sold = orders.where(F.col("net_amount").isNotNull()).groupBy(
        "category", F.to_date(F.trunc("date_id", "quarter")).alias("quarter"), "product_id").agg(
        F.sum("quantity").alias("q"), revenue_sum("gross_amount").alias("g"), revenue_sum().alias("n")).checkpoint()
    earlier = sold.select("category", F.add_months("quarter", 12).alias("quarter"), "product_id",
                          *[F.col(c).alias(f"prev_{c}") for c in "qgn"])
    first, last = sold.agg(F.min("quarter"), F.max("quarter")).first()
    both = sold.join(earlier, key, "full").where(
        (F.add_months("quarter", -12) >= F.lit(first)) & (F.col("quarter") <= F.lit(last)))
    growth = F.col("q") / F.col("prev_q")
    kept, old_discount = F.col("n") - F.col("g"), F.col("prev_n") - F.col("prev_g")
    return both.groupBy("category", "quarter").agg(
        cents(F.col("n")).alias("net_revenue"), cents(F.col("prev_n")).alias("prev_net_revenue"),
        cents(F.when(F.col("prev_q").isNull(), F.col("n"))).alias("new_products"),
        cents(F.when(F.col("q").isNull(), -F.col("prev_n"))).alias("dropped_products"),
        cents(F.col("prev_n") * (growth - 1)).alias("volume_effect"),
        cents(F.col("g") - F.col("prev_g") * growth).alias("price_effect"),
        cents(kept - old_discount * growth).alias("discount_effect"))


def churn_survival(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each customer segment still active after each length of time since the first purchase.

    The Kaplan-Meier estimate: customers who haven't churned count as at risk up to the latest order date of
    all ``orders``.  One row per segment and tenure at which somebody churned.
    """
    churned = F.col("churn_flag") == 1
    latest = orders.agg(F.max("date_id")).first()[0]
    end = F.when(churned, F.col("last_purchase_date")).otherwise(F.lit(latest).cast("date"))
    days = customers.groupBy("customer_segment", F.date_diff(end, "first_purchase_date").alias("tenure_days")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(churned).alias("churned"))
    # The windows see one row per segment and day, not the customers.
    segment = Window.partitionBy("customer_segment")
    at_risk = days.withColumn("at_risk", F.sum("n").over(segment.orderBy(F.desc("tenure_days"))))
    stay = F.product(1 - F.col("churned") / F.col("at_risk")).over(segment.orderBy("tenure_days"))
    return at_risk.where("churned > 0").select(
        "customer_segment", "tenure_days", "at_risk", "churned", stay.alias("surviving"))
