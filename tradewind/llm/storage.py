"""Reading document tables and storing intermediate tables for all executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.session import work_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back, so that
    later steps neither repeat its work nor depend on the executors that did it."""
    path = work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
