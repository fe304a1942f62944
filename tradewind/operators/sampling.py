"""Reproducible sampling by hashing, independent of how work is split.

Spark's ``sample`` seeds each partition separately, so the same data read
with a different split size yields a different sample.  Here each row's
keep/drop decision is a hash of the seed and an identity that does not
depend on partitioning: a key (to sample whole orders) or, for physical
rows, the Parquet file name and the row's index within that file (so
identical repeated rows are still decided independently).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MASK = (1 << 53) - 1


def uniform_hash(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) that is a fixed function of ``seed`` and ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (h.bitwiseAND(F.lit(_MASK))).cast("double") / F.lit(float(1 << 53))


def keep(seed: int, fraction: float, *cols: Column) -> Column:
    """True for the rows a Bernoulli(``fraction``) draw keeps."""
    return uniform_hash(seed, *cols) < F.lit(fraction)


def read_with_row_identity(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table with each row's file name and index within its file."""
    return (spark.read.schema(schema).parquet(path)
            .select("*", F.col("_metadata.file_name").alias("__file"),
                    F.col("_metadata.row_index").alias("__row")))


def bernoulli_rows(rows_with_identity: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each physical row independently with probability ``fraction``."""
    return (rows_with_identity.filter(keep(seed, fraction, F.col("__file"), F.col("__row")))
            .drop("__file", "__row"))
