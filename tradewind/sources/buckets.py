"""Stored tables that can be changed in part.

A table is dealt into buckets by a hash of one column.  A change writes the
buckets it concerns anew and lists them, together with the untouched ones, in the
table's next manifest, so readers see all of the change or nothing of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradewind.session import work_path
from tradewind.sources.store import TableStore

INSERTED, UPDATED, UNCHANGED, NOT_SENT = "inserted", "updated", "unchanged", "not_sent"
_FOLDER = "bucket_of_"


class BucketedTable:
    """A table of ``store`` dealt into buckets by its column ``key``.

    ``buckets`` counts for a table that is written for the first time; a stored
    table keeps its own number.  Choose it so that a bucket holds some hundred
    megabytes.
    """

    def __init__(self, store: TableStore, name: str, key: str, schema: StructType, buckets: int = 64):
        self.store, self.name, self.key, self.schema = store, name, key, schema
        stored = self._folders(store.version(name))
        self.buckets = stored[0][1] if stored else buckets

    def _folders(self, version: int) -> list[tuple[int, int, str]]:
        """Bucket, number of buckets and path of each stored part."""
        out = []
        for path in self.store.segments(self.name, version):
            total, _, bucket = path.rsplit("/", 1)[1].removeprefix(_FOLDER).partition("=")
            out.append((int(bucket), int(total), path))
        return out

    def bucket(self, key: Column | str | None = None) -> Column:
        """The bucket of rows with this key."""
        return F.pmod(F.xxhash64(self.key if key is None else key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """The buckets that hold the keys in the first column of ``keys``."""
        return sorted(r[0] for r in keys.select(self.bucket(F.col(keys.columns[0]))).distinct().collect())

    def read(self, buckets: list[int] | None = None, version: int | None = None) -> DataFrame:
        """The stored rows, or those of some buckets."""
        version = self.store.version(self.name) if version is None else version
        paths = [p for b, _, p in self._folders(version) if buckets is None or b in buckets]
        spark = self.store.spark
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, buckets: list[int] | None = None, after: int | None = None) -> None:
        """Store ``rows`` in place of all rows, or of those in some buckets, where all of
        ``rows`` must belong.  Fails if the table has changed since version ``after``."""
        after = self.store.version(self.name) if after is None else after
        kept = [] if buckets is None else [p for b, _, p in self._folders(after) if b not in buckets]
        column, path = f"{_FOLDER}{self.buckets}", self.store.new_segment_path(self.name)
        # Rebalancing brings the rows of a bucket together and splits a large bucket over tasks.
        dealt = rows.select(*self.schema.names).withColumn(column, self.bucket()).hint("rebalance", column)
        dealt.write.partitionBy(column).parquet(path)
        self.store.publish(self.name, kept + self.store.subfolders(path, column), after)

    def add(self, rows: DataFrame) -> list[int]:
        """Add rows that aren't stored yet; exact copies count as one row.  Returns the
        buckets of all ``rows``."""
        after = self.store.version(self.name)
        touched = self.buckets_of(rows.select(self.key))
        if touched:
            self.replace(self.read(touched, after).unionByName(rows.select(*self.schema.names)).distinct(), touched, after)
        return touched

    def merge(self, rows: DataFrame) -> DataFrame:
        """Insert rows with new keys and replace stored rows whose key is sent again.

        Returns the merged table with ``change``: 'inserted', 'updated' (a column
        differs, two NULLs being equal), 'unchanged' or 'not_sent'.  Only buckets with
        inserted or updated rows are written.  Of several rows sent for a key the one
        with the greatest values counts, compared column by column.
        """
        after, names = self.store.version(self.name), self.schema.names
        whole = F.struct(*names)
        sent = rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema))
        sent = sent.groupBy(F.col(self.key).alias("k")).agg(F.max(whole).alias("sent"))
        touched = self.buckets_of(sent)
        old = self.read(touched, after).select(F.col(self.key).alias("k"), whole.alias("old"))
        change = (F.when(F.col("sent").isNull(), NOT_SENT).when(F.col("old").isNull(), INSERTED)
                  .when(F.col("old").eqNullSafe(F.col("sent")), UNCHANGED).otherwise(UPDATED))
        merged = (old.withColumnRenamed("k", "stored_k").join(sent, F.col("stored_k").eqNullSafe(F.col("k")), "full")
                  .select(F.coalesce("sent", "old").alias("row"), change.alias("change")).select("row.*", "change"))
        path = work_path(self.store.spark, f"merge-{self.name}")
        merged.write.parquet(path)
        merged = self.store.spark.read.schema(merged.schema).parquet(path)
        changed = self.buckets_of(merged.filter(F.col("change").isin(INSERTED, UPDATED)).select(self.key))
        if changed:
            self.replace(merged.filter(self.bucket().isin(changed)), changed, after)
        others = [b for b in range(self.buckets) if b not in touched]
        return merged.unionByName(self.read(others, after).withColumn("change", F.lit(NOT_SENT)))
