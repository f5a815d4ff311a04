"""The star schema: six dimensions and one fact, built from validated sales rows.

Dimensions come from valid rows only.  Surrogate keys are sort ranks, so they are case-sensitive and
shift between loads when a new value sorts earlier.  The fact looks up its surrogate keys through
size-checked joins; customer and product ids pass through with no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import gross_amount, net_amount
from starmart.operators.joins import join_small
from starmart.operators.keys import number_rows

# Order in which the star tables are written: dimensions first, the fact last.
STAR_TABLES: list[str] = [
    "dim_customer", "dim_product", "dim_channel", "dim_sales_rep", "dim_region", "dim_date",
    "fact_sales",
]

CUSTOMER_ATTRIBUTES: list[str] = [
    "customer_name", "customer_segment", "first_purchase_date", "last_purchase_date",
    "monthly_burn", "churn_flag",
]

PRODUCT_COLUMNS: list[str] = ["product_id", "product_name", "category", "sub_category", "brand"]

FACT_COLUMNS: list[str] = [
    "order_id", "customer_id", "product_id", "channel_id", "sales_rep_id", "region_id", "date_id",
    "quantity", "unit_price", "discount_pct", "gross_amount", "net_amount", "operating_expenses",
    "cash_balance", "debt_balance", "customer_type",
]


def dim_customer(valid: DataFrame) -> DataFrame:
    """One row per customer from its row with the latest ``last_purchase_date`` (ties: lowest ``src_pos``).

    A max over a struct that starts with the ordering keys keeps whole rows together and aggregates
    partially before the shuffle, so a customer holding a large share of all rows still reduces to
    one row per input partition.
    """
    latest = F.max(F.struct(
        F.col("last_purchase_date").alias("_lpd"), (-F.col("src_pos")).alias("_pos"),
        *[F.col(c) for c in CUSTOMER_ATTRIBUTES],
    )).alias("_row")
    picked = valid.groupBy("customer_id").agg(latest)
    return picked.select(
        "customer_id",
        F.col("_row.customer_name").alias("customer_name"),
        F.col("_row.customer_segment").alias("customer_segment"),
        F.to_date("_row.first_purchase_date").alias("first_purchase_date"),
        F.to_date("_row.last_purchase_date").alias("last_purchase_date"),
        F.col("_row.monthly_burn").alias("monthly_burn"),
        F.col("_row.churn_flag").alias("churn_flag"),
    )


def dim_product(valid: DataFrame) -> DataFrame:
    """Distinct product descriptions; one id seen with two descriptions gives two rows."""
    return valid.select(*PRODUCT_COLUMNS).distinct()


def numbered_dimension(valid: DataFrame, columns: Sequence[str], id_col: str) -> tuple[DataFrame, int]:
    """Distinct ``columns`` of the valid rows numbered 1..N in code-point order, and N."""
    return number_rows(valid, list(columns), id_col)


def dim_sales_rep(valid: DataFrame) -> DataFrame:
    """Representatives numbered 1..N in sorted order."""
    return numbered_dimension(valid, ["sales_rep"], "sales_rep_id")[0]


def dim_channel(valid: DataFrame) -> DataFrame:
    """Observed (sales channel, payment method) pairs numbered 1..N in sorted order."""
    return numbered_dimension(valid, ["sales_channel", "payment_method"], "channel_id")[0]


def dim_region(valid: DataFrame) -> DataFrame:
    """Regions numbered 1..N in sorted order."""
    return numbered_dimension(valid, ["region"], "region_id")[0]


def calendar(dates: DataFrame, date_col: str = "date_id") -> DataFrame:
    """Calendar attributes of a column of dates; Sunday is day 0 and names are in English."""
    d = F.col(date_col)
    return dates.select(
        d.alias("date_id"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
    )


def dim_date(valid: DataFrame) -> DataFrame:
    """One calendar row per distinct order date, sorted; dates without orders have no row."""
    dates = valid.select(F.to_date("order_date").alias("date_id")).distinct()
    return calendar(dates).orderBy("date_id")


def with_amounts(valid: DataFrame) -> DataFrame:
    """Valid rows with ``gross_amount`` and ``net_amount`` in cents and ``date_id``."""
    return valid.withColumns({
        "gross_amount": gross_amount(),
        "net_amount": net_amount(),
        "date_id": F.to_date("order_date"),
    })


@dataclass
class Star:
    """The seven star tables and the row counts known while building them."""

    tables: dict[str, DataFrame]
    sizes: dict[str, int] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def fact_sales(valid: DataFrame, channel: tuple[DataFrame, int] | None = None,
               rep: tuple[DataFrame, int] | None = None,
               region: tuple[DataFrame, int] | None = None) -> DataFrame:
    """One row per valid order with surrogate keys looked up from the numbered dimensions."""
    channel = channel or numbered_dimension(valid, ["sales_channel", "payment_method"], "channel_id")
    rep = rep or numbered_dimension(valid, ["sales_rep"], "sales_rep_id")
    region = region or numbered_dimension(valid, ["region"], "region_id")
    f = with_amounts(valid)
    f = join_small(f, channel[0], ["sales_channel", "payment_method"], small_rows=channel[1])
    f = join_small(f, rep[0], ["sales_rep"], small_rows=rep[1])
    f = join_small(f, region[0], ["region"], small_rows=region[1])
    return f.select(*FACT_COLUMNS)


def build_star(valid: DataFrame) -> Star:
    """The seven star tables over one validated input, which the caller should have materialized."""
    channel = numbered_dimension(valid, ["sales_channel", "payment_method"], "channel_id")
    rep = numbered_dimension(valid, ["sales_rep"], "sales_rep_id")
    region = numbered_dimension(valid, ["region"], "region_id")
    tables = {
        "dim_customer": dim_customer(valid),
        "dim_product": dim_product(valid),
        "dim_channel": channel[0],
        "dim_sales_rep": rep[0],
        "dim_region": region[0],
        "dim_date": dim_date(valid),
        "fact_sales": fact_sales(valid, channel, rep, region),
    }
    sizes = {"dim_channel": channel[1], "dim_sales_rep": rep[1], "dim_region": region[1]}
    return Star(tables, sizes)


def join_back(star: Star) -> DataFrame:
    """The star joined back into one wide row per fact row, labels looked up by surrogate key."""
    fact = star["fact_sales"]
    out = join_small(fact, star["dim_channel"], ["channel_id"], small_rows=star.sizes.get("dim_channel"))
    out = join_small(out, star["dim_sales_rep"], ["sales_rep_id"],
                     small_rows=star.sizes.get("dim_sales_rep"))
    out = join_small(out, star["dim_region"], ["region_id"], small_rows=star.sizes.get("dim_region"))
    return out.select(
        "order_id", "customer_id", "product_id", "date_id", "quantity", "gross_amount",
        "net_amount", "sales_channel", "payment_method", "sales_rep", "region",
    )
