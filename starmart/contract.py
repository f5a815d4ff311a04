"""The sales contract: the 25 fields of a sales record, their types and the rules they obey.

Everything that names a sales column lives here, so the operators stay generic and the same
functions work on other tables when given other column lists.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 contract fields, in contract order.
FIELDS: list[str] = [
    "order_id", "customer_id", "customer_name", "customer_segment", "customer_type",
    "first_purchase_date", "last_purchase_date", "product_id", "product_name", "category",
    "sub_category", "brand", "order_date", "quantity", "unit_price", "discount_pct",
    "sales_channel", "payment_method", "sales_rep", "region", "operating_expenses",
    "cash_balance", "debt_balance", "monthly_burn", "churn_flag",
]

# Required text fields: rejected when missing or blank.
TEXT_FIELDS: list[str] = [
    "order_id", "customer_id", "customer_name", "customer_segment", "customer_type",
    "product_id", "product_name", "category", "sub_category", "brand",
    "sales_channel", "payment_method", "sales_rep", "region",
]

# Timestamp fields: YYYY-MM-DD with an optional HH:MM:SS, no offset.
DATE_FIELDS: list[str] = ["first_purchase_date", "last_purchase_date", "order_date"]

# Whole-number fields: required, a decimal with no fractional part within int range.
WHOLE_FIELDS: list[str] = ["quantity", "churn_flag"]

# Money fields: optional plain decimals; a missing value stays null.
MONEY_FIELDS: list[str] = [
    "unit_price", "discount_pct", "operating_expenses", "cash_balance", "debt_balance",
    "monthly_burn",
]

# Money fields that must not be negative.
NON_NEGATIVE_FIELDS: list[str] = ["unit_price", "discount_pct", "operating_expenses", "monthly_burn"]

# The eight numeric measures that the profiling works on, in contract order.
MEASURES: list[str] = [
    "quantity", "unit_price", "discount_pct", "operating_expenses", "cash_balance",
    "debt_balance", "monthly_burn", "churn_flag",
]

# Categorical columns listed by the distinct-value profile.
CATEGORICAL_FIELDS: list[str] = [
    "customer_segment", "customer_type", "product_name", "category", "sub_category", "brand",
    "sales_channel", "payment_method", "sales_rep", "region",
]

# Missing-value tokens: the default NA strings of the pandas CSV reader.  A raw value equal to
# one of them (exactly, before stripping) is missing.
NA_TOKENS: list[str] = [
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Unicode White_Space characters removed from both ends of every field (tab, line breaks,
# no-break spaces and the other space separators); inner text and case are kept.
WHITESPACE: str = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_TYPES: dict[str, T.DataType] = {
    **{f: T.StringType() for f in TEXT_FIELDS},
    **{f: T.TimestampNTZType() for f in DATE_FIELDS},
    **{f: T.IntegerType() for f in WHOLE_FIELDS},
    **{f: T.DoubleType() for f in MONEY_FIELDS},
}

# Typed schema of a validated sales record.
TYPED_SCHEMA = T.StructType([T.StructField(f, _TYPES[f], True) for f in FIELDS])


def field_type(name: str) -> T.DataType:
    """Spark type of a contract field after validation."""
    return _TYPES[name]
