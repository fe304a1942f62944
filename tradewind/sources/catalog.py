"""Open the nine typed tables by name, list their columns and count rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tradewind.model import LOAD_ORDER, TABLES, TableSpec, spark_type_name



class Dataset(Mapping):
    """The marketplace tables by name, each read on first use.

    A job touching three tables lists and reads only those three folders.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name not in TABLES:
                raise KeyError(name)
            self._tables[name] = read_table(self._spark, self._root, TABLES[name])
        return self._tables[name]

    def stored_schema(self, name: str) -> StructType:
        """The schema that the table's files have."""
        try:
            return self._spark.read.parquet(table_path(self._root, name)).schema
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return TABLES[name].schema

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """The stored table with its declared schema; empty if never written."""
    try:
        return spark.read.schema(spec.schema).parquet(table_path(root, spec.name))
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], spec.schema)
        raise


def open_dataset(spark: SparkSession, root: str, register_views: bool = False) -> Dataset:
    """All nine tables keyed by name; optionally registered as SQL views."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        raise FileNotFoundError(f"no such data folder: {root}")
    db = Dataset(spark, root)
    if register_views:
        for name in TABLES:
            db[name].createOrReplaceTempView(name)
    return db


def dataset_schema(db: Dataset) -> DataFrame:
    """``table, position, column, spark_type``: the columns that are stored, which
    for a table never written are the declared ones."""
    spark = db["customers"].sparkSession
    rows = []
    for spec in LOAD_ORDER:
        fields = (db.stored_schema(spec.name) if isinstance(db, Dataset) else db[spec.name].schema).fields
        for pos, f in enumerate(fields, start=1):
            rows.append((spec.name, pos, f.name, spark_type_name(f.dataType)))
    return spark.createDataFrame(rows, "table string, position int, column string, spark_type string")


def table_row_counts(db: Dataset) -> DataFrame:
    """Rows in each table, repeated rows and rows with NULLs included."""
    parts = [db[name].agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table"), "n_rows")
             for name in TABLES if name in db]
    return reduce(DataFrame.unionByName, parts)
