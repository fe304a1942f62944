"""Data quality views: exact repeated rows and shared review ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.model import LOAD_ORDER

def N():
    """Row count aggregate."""
    return F.count(F.lit(1))


def repeated_rows_report(db) -> DataFrame:
    """Rows, distinct rows and extra copies per table (NULLs compare equal)."""
    parts = []
    for spec in LOAD_ORDER:
        df = db[spec.name]
        per_row = df.groupBy(*df.columns).agg(N().alias("copies"))
        parts.append(per_row.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"),
                                 N().alias("n_distinct"))
                     .select(F.lit(spec.name).alias("table"), "n_rows", "n_distinct",
                             (F.col("n_rows") - F.col("n_distinct")).alias("n_extra")))
    return reduce(DataFrame.unionByName, parts)


def shared_review_ids(db) -> DataFrame:
    """Review ids whose rows are not all identical."""
    r = db["order_reviews"]
    variants = r.groupBy(*r.columns).agg(N().alias("copies"))
    return (variants.groupBy("review_id")
            .agg(F.sum("copies").cast("bigint").alias("n_rows"), N().alias("n_variants"),
                 F.count_distinct("order_id").alias("n_orders"),
                 F.count_distinct("review_score").alias("n_scores"))
            .filter(F.col("n_variants") > 1)
            .select("review_id", "n_rows", "n_orders", "n_scores"))
