"""starmart: a PySpark library that turns raw sales records into an analysable star schema.

The library reads sales drops (Parquet landing tables or CSV files), removes duplicate orders,
validates each row against a typed contract, keeps the rejects with their reasons, builds six
dimensions and one fact, checks primary and foreign keys, loads the star into Parquet folders or
JDBC tables, profiles the raw data and answers business questions about revenue, discounts,
churn and trends.  Every step is a plain function over Spark DataFrames built from built-in
column expressions, so Catalyst and whole-stage code generation do the work on the executors.
"""

__version__ = "0.1.0"
