"""Loading CSV files into checked, typed tables of a ``TableStore``.

A table is tried only after its parents, parsed once into a new part of the
table that readers don't see yet, and checked there: every field fits its
type, required columns are filled, the primary key is unique within the
batch and against stored rows, and every foreign key value has a stored
parent (the category key is checked after loading instead).  Only a table
that passes is published, in one atomic step; the first failing table stops
the load and leaves the earlier ones loaded.  Reviews get surrogate ids
continuing after the stored maximum, in file order.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.exprs import key_text
from tradewind.model import LOAD_ORDER, TABLES, TableSpec, foreign_keys_of
from tradewind.operators.integrity import duplicate_keys, missing_parents, null_violations
from tradewind.operators.ranking import with_input_position
from tradewind.session import stored, work_path
from tradewind.sources.csvio import BAD_RECORD, LINE, UNFIT, misfit, number_lines, read_csv_tagged, type_problems, typed
from tradewind.sources.store import TableStore, stored_schema

LOADED, SKIPPED, FAILED, NOT_TRIED = "loaded", "skipped", "failed", "not_tried"


@dataclass
class TableOutcome:
    table: str
    status: str
    n_rows: int
    problems: dict[str, int] | None = None


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def batch_problems(store: TableStore, spec: TableSpec, batch: DataFrame) -> dict[str, int]:
    """Which kinds of problem a batch has (1 if any), found in one Spark job."""
    checks = {"type": batch.filter(UNFIT)}
    if spec.required:
        checks["not_null"] = null_violations(batch, spec.name, list(spec.required),
                                             list(spec.primary_key) or list(spec.required))
    if spec.primary_key:
        key = list(spec.primary_key)
        checks["duplicate_key"] = duplicate_keys(batch.select(*key), key)
        checks["stored_key"] = batch.select(*key).join(store.read(spec).select(*key), key, "left_semi")
    for fk in foreign_keys_of(spec.name):
        if not fk.deferred:
            checks[f"fk:{fk.name}"] = missing_parents(batch, store.read(fk.parent), fk)
    flags = [df.limit(1).select(F.lit(kind).alias("kind")) for kind, df in checks.items()]
    found = {r.kind for r in reduce(DataFrame.unionByName, flags).collect()}
    return {kind: int(kind in found) for kind in checks}


def _write_typed(spark: SparkSession, store: TableStore, spec: TableSpec, path: str, segment: str) -> DataFrame:
    """Write a CSV file's rows as a segment, and return them with a mark on lines that
    don't fit the table's types.  Readers of the table don't see the mark.

    Rows are written once.  Only a table with ids of its own has its lines staged first,
    as a line's number depends on the length of all splits before it.
    """
    lines, staging = read_csv_tagged(spark, spec, path), None
    if spec.surrogate_key:
        staging = f"{store.root}/_staging/{spec.name}-{uuid.uuid4().hex}"
        lines.write.parquet(staging)
        lines = number_lines(spark.read.parquet(staging))
    rows = typed(lines.withColumn(UNFIT, misfit(spec)), spec)
    if spec.surrogate_key:
        rows = rows.withColumn(spec.surrogate_key, F.col(LINE) + F.lit(_next_id(store, spec) - 1))
    rows = rows.select(*stored_schema(spec).names, UNFIT)
    rows.write.parquet(segment)
    if staging:
        _remove(spark, staging)
    return spark.read.schema(rows.schema).parquet(segment)


def load_table(spark: SparkSession, store: TableStore, spec: TableSpec, path: str) -> TableOutcome:
    """Write one table's CSV as a segment, check it and (if clean) publish it as an append."""
    segment = store.new_segment_path(spec.name)
    problems = batch_problems(store, spec, _write_typed(spark, store, spec, path, segment))
    if any(problems.values()):
        _remove(spark, segment)
        return TableOutcome(spec.name, FAILED, store.count(spec.name), problems)
    store.commit_segment(spec.name, segment, append=True)
    return TableOutcome(spec.name, LOADED, store.count(spec.name))


def _remove(spark: SparkSession, path: str) -> None:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


def _next_id(store: TableStore, spec: TableSpec) -> int:
    top = store.read(spec).agg(F.max(spec.surrogate_key)).first()[0]
    return (top or 0) + 1


def _csv_path(csv_dir: str, spec: TableSpec, files: dict[str, str] | None) -> str:
    return f"{csv_dir.rstrip('/')}/{(files or {}).get(spec.name, spec.name + '.csv')}"


def load_dataset(spark: SparkSession, csv_dir: str, store: TableStore | str,
                 truncate: bool = False, files: dict[str, str] | None = None) -> DataFrame:
    """Load ``<table>.csv`` files (parents first) and report each table's outcome.

    ``store`` is a ``TableStore`` or the folder of one.  With ``truncate``
    every stored table is emptied first, whether or not its file is
    present: a full refresh.  Without it the load appends, and keys already
    stored count as duplicates.
    """
    if isinstance(store, str):
        store = TableStore(spark, store)
    if not _exists(spark, csv_dir):
        raise FileNotFoundError(f"CSV directory not found: {csv_dir}")
    if truncate:
        for spec in LOAD_ORDER:
            store.truncate(spec.name)
    outcomes: list[TableOutcome] = []
    stopped = False
    for spec in LOAD_ORDER:
        if stopped:
            outcomes.append(TableOutcome(spec.name, NOT_TRIED, store.count(spec.name)))
            continue
        path = _csv_path(csv_dir, spec, files)
        if not _exists(spark, path):
            outcomes.append(TableOutcome(spec.name, SKIPPED, store.count(spec.name)))
            continue
        outcome = load_table(spark, store, spec, path)
        outcomes.append(outcome)
        stopped = outcome.status == FAILED
    return spark.createDataFrame([(o.table, o.status, o.n_rows) for o in outcomes],
                                 "table string, status string, n_rows bigint")


def _staged_lines(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """The numbered lines of a CSV file as text, parsed once into the working folder."""
    staged = work_path(spark, f"lines-{spec.name}")
    read_csv_tagged(spark, spec, path).write.parquet(staged)
    return number_lines(spark.read.parquet(staged))


def broken_rules(store: TableStore, spec: TableSpec, raw: DataFrame) -> DataFrame:
    """``rule, column, n_rows, example`` for each rule that the lines ``raw`` of a file
    break, on their own or together with the stored tables.

    Rules are 'type', 'required', 'primary_key' and 'foreign_key'.  A line with the wrong
    number of fields counts for 'type' alone, with a NULL column and itself as the example.
    """
    lines = raw.filter(F.col(BAD_RECORD).isNull())
    batch = typed(lines, spec)
    found = [type_problems(raw, spec).groupBy("column").agg(F.count(F.lit(1)).alias("n_rows"), F.min("value").alias("example"))
             .select(F.lit("type").alias("rule"), "column", "n_rows", "example")]
    if spec.required:
        empty = F.filter(F.array(*(F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required)), lambda c: c.isNotNull())
        found.append(lines.select(F.explode(empty).alias("column")).groupBy("column").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit("required").alias("rule"), "column", "n_rows", F.lit(None).cast("string").alias("example")))
    if spec.primary_key:
        key = list(spec.primary_key)
        counts = batch.select(*key).dropna().groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        stored = store.read(spec).select(*key, F.lit(True).alias("stored")).distinct()
        repeated = counts.join(stored, key, "left").filter("n > 1 or stored")
        found.append(repeated.agg(F.sum("n").alias("n_rows"), F.min(key_text(key)).alias("example"))
                     .select(F.lit("primary_key").alias("rule"), F.lit("|".join(key)).alias("column"), "n_rows", "example"))
    for fk in foreign_keys_of(spec.name):
        if not fk.deferred:
            found.append(missing_parents(batch, store.read(fk.parent), fk)
                         .agg(F.sum("n_rows").alias("n_rows"), F.min("missing_value").cast("string").alias("example"))
                         .select(F.lit("foreign_key").alias("rule"), F.lit(fk.column).alias("column"), "n_rows", "example"))
    return reduce(DataFrame.unionByName, found).filter("n_rows > 0")


def explain_failed_load(spark: SparkSession, csv_dir: str, store: TableStore | str,
                        truncate: bool = False, files: dict[str, str] | None = None) -> DataFrame:
    """Load as ``load_dataset`` does, and return why a table was refused:
    ``table, rule, column, n_rows, example``, without rows if none was."""
    if isinstance(store, str):
        store = TableStore(spark, store)
    outcomes = load_dataset(spark, csv_dir, store, truncate, files).collect()
    failed = next((TABLES[o.table] for o in outcomes if o.status == FAILED), None)
    if failed is None:
        return spark.createDataFrame([], "table string, rule string, column string, n_rows bigint, example string")
    raw = _staged_lines(spark, failed, _csv_path(csv_dir, failed, files))
    return broken_rules(store, failed, raw).select(F.lit(failed.name).alias("table"), "*")


def append_reviews(store: TableStore, reviews: DataFrame) -> None:
    """Append review rows with ids continuing after the stored maximum, in input order."""
    spec = TABLES["order_reviews"]
    start = _next_id(store, spec)
    numbered = with_input_position(reviews.select(*spec.column_names), out=spec.surrogate_key, start=start)
    store.write(spec.name, numbered.select(*[f.name for f in stored_schema(spec).fields]), append=True)


# Loading with a quarantine instead of all-or-nothing.

NULL_REQUIRED, DUPLICATE_KEY, MISSING_PARENT, KEPT = "null_required", "duplicate_key", "missing_parent", "kept"
MISFIT = "type"
REASON = "__reason"


def _split_duplicates(df: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected) for rows whose key is filled.

    Identical copies collapse to one kept row; a key carried by differing
    rows rejects all of them.  Rows are grouped first, so a key repeated
    many times is one grouped row per variant, never a large window.
    """
    cols = df.columns
    variants = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = variants.groupBy(*key).agg(F.count(F.lit(1)).alias("__variants"))
    v = variants.join(per_key, key)
    single = F.col("__variants") == 1
    kept = v.filter(single).select(*cols)
    copies_rejected = F.when(single, F.col("__copies") - 1).otherwise(F.col("__copies"))
    rejected = (v.withColumn("__r", copies_rejected).filter(F.col("__r") > 0)
                .withColumn("__i", F.explode(F.sequence(F.lit(1), F.col("__r").cast("int"))))
                .select(*cols))
    return kept, rejected


def _quarantine(store: TableStore, spec: TableSpec, rows: DataFrame, reason: Column) -> None:
    record = F.to_json(F.struct(*(c for c in [*spec.column_names, BAD_RECORD] if c in rows.columns)))
    store.write("quarantine", rows.select(F.lit(spec.name).alias("table"), reason.alias("reason"), record.alias("record")), append=True)


def load_files_with_quarantine(spark: SparkSession, csv_dir: str, store: TableStore, files: dict[str, str] | None = None) -> DataFrame:
    """``load_with_quarantine`` for ``<table>.csv`` files.  Lines that don't fit the
    table's types go to the quarantine with the reason ``type``; a table whose file is
    missing gains no rows."""
    if not _exists(spark, csv_dir):
        raise FileNotFoundError(f"CSV directory not found: {csv_dir}")
    db = {}
    for spec in LOAD_ORDER:
        path = _csv_path(csv_dir, spec, files)
        if not _exists(spark, path):
            db[spec.name] = spark.createDataFrame([], spec.schema)
            continue
        raw = _staged_lines(spark, spec, path)
        _quarantine(store, spec, raw.filter(misfit(spec)), F.lit(MISFIT))
        db[spec.name] = typed(raw.filter(~misfit(spec)), spec).drop(LINE)
    return load_with_quarantine(spark, db, store)


def _decided(store: TableStore, spec: TableSpec, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows to keep, and the rejected ones with their reason."""
    cols = rows.columns
    incomplete = reduce(lambda a, b: a | b, (F.col(c).isNull() for c in spec.required), F.lit(False))
    rejected = rows.filter(incomplete).withColumn(REASON, F.lit(NULL_REQUIRED))
    kept = rows.filter(~incomplete)
    if spec.primary_key:
        key = list(spec.primary_key)
        repeated = stored(kept.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*key), f"repeated-{spec.name}")
        copies, duplicates = _split_duplicates(kept.join(repeated, key, "left_semi").select(*cols), key)
        kept = kept.join(repeated, key, "left_anti").select(*cols).unionByName(copies)
        rejected = rejected.unionByName(duplicates.withColumn(REASON, F.lit(DUPLICATE_KEY)))
    for fk in foreign_keys_of(spec.name):
        if fk.deferred:
            continue
        parents = store.read(fk.parent).select(F.col(fk.parent_column).alias(fk.column))
        missing = stored(rows.select(fk.column).dropna().distinct().join(parents, fk.column, "left_anti"), f"missing-{fk.name}")
        rejected = rejected.unionByName(kept.join(missing, fk.column, "left_semi").select(*cols).withColumn(REASON, F.lit(MISSING_PARENT)))
        kept = kept.join(missing, fk.column, "left_anti").select(*cols)
    return kept, rejected


def load_with_quarantine(spark: SparkSession, db: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Keep valid rows, quarantine the rest with a reason; counts per table and reason.

    Reasons, first match wins: ``null_required`` (a primary key or NOT NULL
    column is NULL), ``duplicate_key`` and ``missing_parent`` (a non-NULL
    foreign key with no kept parent; the category key is not checked).
    Repeated keys and keys without a parent are found first, from the key columns alone;
    the rows then only look them up.
    """
    for spec in LOAD_ORDER:
        kept, rejected = _decided(store, spec, db[spec.name].select(*spec.column_names))
        if spec.surrogate_key:
            kept = with_input_position(stored(kept, f"kept-{spec.name}"), out=spec.surrogate_key, start=_next_id(store, spec))
        store.write(spec.name, kept.select(*[f.name for f in stored_schema(spec).fields]), append=True)
        _quarantine(store, spec, rejected, F.col(REASON))
    q = store.read("quarantine", schema="table string, reason string, record string")
    rejected_counts = q.groupBy("table", "reason").agg(F.count(F.lit(1)).alias("n_rows"))
    kept_counts = None
    for spec in LOAD_ORDER:
        part = store.read(spec).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(spec.name).alias("table"), F.lit(KEPT).alias("reason"), "n_rows")
        kept_counts = part if kept_counts is None else kept_counts.unionByName(part)
    return kept_counts.unionByName(rejected_counts)
