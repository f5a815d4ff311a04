"""Where sales records come from: Parquet landing tables, CSV drop files and partner feed lines."""

from starmart.sources.csv_files import read_sales_csv
from starmart.sources.feed import feed_schema_drift, ingest_feed_lines, parse_feed_lines
from starmart.sources.tables import read_table

__all__ = [
    "read_sales_csv", "feed_schema_drift", "ingest_feed_lines", "parse_feed_lines", "read_table",
]
