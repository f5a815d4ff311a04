"""Product pairs bought by the same customers, counted as a blocked matrix product.

The number of customers who bought both a and b is entry (a, b) of Bᵀ·B, where B is the 0/1
customer × product matrix.  Rather than listing every pair of products inside each customer (which
is quadratic in a customer's products and puts a customer with thousands of them in one task),
customers are hashed into shards and products numbered into blocks.  Each task multiplies one shard's
slice of two product blocks with NumPy and emits only the nonzero counts of that block pair; the
shard counts are then summed per pair by an ordinary aggregation.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_small
from starmart.operators.keys import number_rows

# Products per block: one task multiplies two blocks of this width.
PRODUCTS_PER_BLOCK = 1024
# Customers per shard: bounds the rows of the matrices one task builds.
CUSTOMERS_PER_SHARD = 4096

_PAIR_SCHEMA = "pa long, pb long, n long"


def _block_pair_counts(block: int):
    def multiply(pdf: pd.DataFrame) -> pd.DataFrame:
        bi, bj = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
        cust, _ = pd.factorize(pdf["customer_id"])
        col = (pdf["pidx"].to_numpy() % block).astype(np.int64)
        blk = pdf["block"].to_numpy()
        nc = int(cust.max()) + 1
        left = np.zeros((nc, block), dtype=np.float32)
        rows_l = blk == bi
        left[cust[rows_l], col[rows_l]] = 1.0
        if bi == bj:
            counts = left.T @ left
            counts = np.triu(counts, k=1)
        else:
            right = np.zeros((nc, block), dtype=np.float32)
            rows_r = blk == bj
            right[cust[rows_r], col[rows_r]] = 1.0
            counts = left.T @ right
        a, b = np.nonzero(counts)
        return pd.DataFrame({"pa": a.astype(np.int64) + bi * block,
                             "pb": b.astype(np.int64) + bj * block,
                             "n": counts[a, b].astype(np.int64)})
    return multiply


def product_pair_affinity(orders: DataFrame, min_customers: int = 3,
                          products_per_block: int = PRODUCTS_PER_BLOCK,
                          customers_per_shard: int = CUSTOMERS_PER_SHARD) -> DataFrame:
    """Pairs ``product_a < product_b`` with at least ``min_customers`` common buyers, and lift."""
    # Distinct (customer, product) pairs are written once: every later step and size check reads
    # them instead of recomputing the orders.
    bought = orders.select("customer_id", "product_id").distinct().checkpoint(eager=True)
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    numbered, n_products = number_rows(buyers, ["product_id"], "pidx", distinct=False)
    numbered = numbered.withColumn("pidx", F.col("pidx") - 1).checkpoint(eager=True)
    n_customers = bought.select("customer_id").distinct().count()
    block = max(1, min(products_per_block, n_products))
    n_blocks = max(1, math.ceil(n_products / block))
    shards = max(1, math.ceil(n_customers / customers_per_shard))
    rows = join_small(bought, numbered.select("product_id", "pidx"), ["product_id"],
                      small_rows=n_products)
    rows = rows.select(
        "customer_id", "pidx",
        F.floor(F.col("pidx") / block).cast("int").alias("block"),
        F.pmod(F.xxhash64("customer_id"), F.lit(shards)).cast("int").alias("shard"),
    )
    # Each row joins the tasks of every block pair that contains its block.
    other = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("other")
    spread = rows.select("*", other).select(
        "customer_id", "pidx", "block", "shard",
        F.least("block", "other").alias("bi"), F.greatest("block", "other").alias("bj"))
    partial = spread.groupBy("shard", "bi", "bj").applyInPandas(_block_pair_counts(block),
                                                                _PAIR_SCHEMA)
    pairs = partial.groupBy("pa", "pb").agg(F.sum("n").alias("customers")).where(
        F.col("customers") >= min_customers)
    a = numbered.select(F.col("pidx").alias("pa"), F.col("product_id").alias("product_a"),
                        F.col("buyers").alias("customers_a"))
    b = numbered.select(F.col("pidx").alias("pb"), F.col("product_id").alias("product_b"),
                        F.col("buyers").alias("customers_b"))
    out = join_small(join_small(pairs, a, ["pa"], small_rows=n_products), b, ["pb"],
                     small_rows=n_products)
    lift = F.col("customers") * F.lit(float(n_customers)) / (F.col("customers_a") * F.col("customers_b"))
    return out.select("product_a", "product_b", F.col("customers").cast("bigint"),
                      F.col("customers_a").cast("bigint"), F.col("customers_b").cast("bigint"),
                      lift.alias("lift"))
