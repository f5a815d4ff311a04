"""Resent copies of orders that say something else than the copy that deduplication keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.contract import FIELDS
from starmart.operators import quality
from starmart.operators.dedup import first_positions
from starmart.operators.joins import join_small
from starmart.session import stored


def resent_order_changes(raw: DataFrame) -> DataFrame:
    """Every copy of an order that differs from the kept one, with the names of the changed fields.

    ``kept_valid`` and ``copy_valid`` tell whether either row alone passes the sales contract.  Most
    copies are equal to the kept row; they drop out by a digest, before any field is compared.  Orders
    sent once are never shuffled with their fields.
    """
    firsts = first_positions(raw).where("copies > 1 AND _dedup_key IS NOT NULL").select(
        "_dedup_key", F.col("src_pos").alias("kept_src_pos"))
    # Present values are never empty, so the empty text stands for a missing one.  Two hashes make 128 bits.
    fields = [F.coalesce(f"_n_{f}", F.lit("")) for f in FIELDS]
    digest = F.struct(F.xxhash64(*fields).alias("a"), F.xxhash64(F.lit(1), *fields).alias("b"))
    rows = quality.normalized(raw).select("src_pos", F.col("_n_order_id").alias("_dedup_key"), digest.alias("digest"))
    copies = stored(rows.join(firsts, "_dedup_key"))
    kept = copies.where("src_pos = kept_src_pos").select("kept_src_pos", F.col("digest").alias("kept_digest"))
    changed = copies.where("src_pos != kept_src_pos").join(kept, "kept_src_pos").where(
        "digest != kept_digest").select("src_pos", "kept_src_pos").checkpoint()

    wanted = changed.select("src_pos").union(changed.select("kept_src_pos")).distinct()
    typed = quality.typed(join_small(raw, wanted, ["src_pos"])).select(
        "src_pos", F.struct(*(F.col(f"_n_{f}").alias(f) for f in FIELDS)).alias("row"),
        (F.size(quality.contract_errors()) == 0).alias("valid")).checkpoint()
    copy = typed.select("src_pos", F.col("row").alias("copy"), F.col("valid").alias("copy_valid"))
    kept = typed.select(F.col("src_pos").alias("kept_src_pos"), F.col("row").alias("kept"),
                        F.col("valid").alias("kept_valid"))
    differing = F.array(*(F.when(~F.col(f"copy.{f}").eqNullSafe(F.col(f"kept.{f}")), F.lit(f)) for f in FIELDS))
    return changed.join(copy, "src_pos").join(kept, "kept_src_pos").select(
        "src_pos", F.col("kept.order_id").alias("order_id"), "kept_src_pos",
        F.array_sort(F.array_compact(differing)).alias("changed_fields"), "kept_valid", "copy_valid")
