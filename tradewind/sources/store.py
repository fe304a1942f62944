"""A folder of tables whose replacement is atomic for readers.

Each table is a set of Parquet folders ("segments").  Numbered manifest
files list the table's current segments; a writer first writes a new
segment completely and only then publishes the next manifest, created
under a name that cannot already exist.  Readers take the highest
manifest, so they see either the old or the new table, never a partial
write; a job stopped part way leaves only an unlisted segment behind.
Appending lists the old segments plus the new one, so stored rows are
never rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tradewind.model import LOAD_ORDER, TABLES, TableSpec

_MANIFEST = "_manifest-"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # Manifests.

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[int]:
        found = self._fs.globStatus(self._Path(f"{self._table_dir(name)}/{_MANIFEST}*"))
        out = []
        for st in found or []:
            tail = st.getPath().getName()[len(_MANIFEST):]
            if tail.isdigit():
                out.append(int(tail))
        return sorted(out)

    def _read_text(self, path: str) -> str:
        jvm = self.spark._jvm
        stream = self._fs.open(self._Path(path))
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def version(self, name: str) -> int:
        """The version of a table that is published now, 0 before the first."""
        return max(self._versions(name), default=0)

    def segments(self, name: str, version: int | None = None) -> list[str]:
        version = self.version(name) if version is None else version
        if not version:
            return []
        text = self._read_text(f"{self._table_dir(name)}/{_MANIFEST}{version:012d}")
        return [s for s in text.split("\n") if s]

    def publish(self, name: str, segments: list[str], after: int) -> None:
        """Publish the version after the one that the change started from."""
        nxt = after + 1
        tmp = self._Path(f"{self._table_dir(name)}/_tmp-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray("\n".join(segments).encode("utf-8")))
        finally:
            out.close()
        final = self._Path(f"{self._table_dir(name)}/{_MANIFEST}{nxt:012d}")
        if self._fs.exists(final) or not self._fs.rename(tmp, final):
            self._fs.delete(tmp, False)
            raise RuntimeError(f"concurrent change to table {name}; nothing published")

    def subfolders(self, path: str, prefix: str) -> list[str]:
        """The folders right below ``path`` whose names begin so."""
        found = self._fs.listStatus(self._Path(path))
        names = [st.getPath().getName() for st in found if st.isDirectory()]
        return [f"{path}/{n}" for n in sorted(names) if n.startswith(prefix)]

    # Tables.

    def new_segment_path(self, name: str) -> str:
        return f"{self._table_dir(name)}/seg-{uuid.uuid4().hex}"

    def commit_segment(self, name: str, segment: str, append: bool) -> None:
        """Publish a fully written segment as the table or as an addition to it."""
        version = self.version(name)
        current = self.segments(name, version) if append else []
        self.publish(name, current + [segment], version)

    def write(self, name: str, df: DataFrame, append: bool = False) -> None:
        seg = self.new_segment_path(name)
        df.write.mode("errorifexists").parquet(seg)
        self.commit_segment(name, seg, append)

    def truncate(self, name: str) -> None:
        self.publish(name, [], self.version(name))

    def read(self, spec: TableSpec | str, schema=None) -> DataFrame:
        spec = TABLES[spec] if isinstance(spec, str) and spec in TABLES else spec
        name = spec if isinstance(spec, str) else spec.name
        schema = schema or (None if isinstance(spec, str) else stored_schema(spec))
        segs = self.segments(name)
        if not segs:
            if schema is None:
                raise KeyError(f"table {name} has never been written")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*segs)

    def dataset(self, register_views: bool = True) -> dict[str, DataFrame]:
        db = {spec.name: self.read(spec) for spec in LOAD_ORDER}
        if register_views:
            for name, df in db.items():
                df.createOrReplaceTempView(name)
        return db

    def count(self, name: str) -> int:
        segs = self.segments(name)
        return self.spark.read.parquet(*segs).count() if segs else 0


def stored_schema(spec: TableSpec):
    """The stored schema: declared columns, with the surrogate id first."""
    from pyspark.sql import types as T
    if spec.surrogate_key:
        return T.StructType([T.StructField(spec.surrogate_key, T.LongType(), True)] + spec.schema.fields)
    return spec.schema


def copy_into_store(spark: SparkSession, source_dir: str, store: TableStore,
                    names: list[str] | None = None) -> None:
    """Snapshot tables from a folder of ``<table>.parquet`` files into a store."""
    from tradewind.sources.catalog import read_table
    for spec in LOAD_ORDER:
        if names is None or spec.name in names:
            store.write(spec.name, read_table(spark, source_dir, spec))
