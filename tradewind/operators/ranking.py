"""Positions and running totals over a total order, without one big task.

A window with no PARTITION BY moves every row into a single task.  Here the
rows are range-partitioned by the order instead; each partition numbers and
sums its own rows, and the per-partition counts and totals (one row per
partition, so their size is bounded by the partition count) give each
partition its starting offset.  The sorted rows are checkpointed first so
that both passes see the same partitions even if a task is re-run.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.session import checkpoint_root

_PID = "__part"
_SEQ = "__seq"
_FILE = "__file"
_ROW = "__row"


def _stable(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _offsets(tagged: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Per partition: the sums of ``measures`` over all earlier partitions."""
    per_part = tagged.groupBy(_PID).agg(*[m.alias(k) for k, m in measures.items()])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # One row per partition: a single-task window here is bounded and tiny.
    return F.broadcast(per_part.select(
        _PID,
        *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"{k}_before") for k in measures],
        *[F.sum(k).over(everything).alias(f"{k}_all") for k in measures]))


def with_position(df: DataFrame, order_by: list[Column], out: str = "position",
                  start: int = 1, running: dict[str, str] | None = None,
                  count_col: str | None = None) -> DataFrame:
    """Add the row's position (``start``-based) in the total order ``order_by``.

    ``running`` maps output column -> value column for cumulative sums in the
    same order (this row and all before it); ``<output>_total`` holds the sum
    over all rows.  ``count_col``, if given, receives the number of rows.
    ``order_by`` must be a total order (end it with a unique key) for the
    result to be reproducible.

    Positions need no further shuffle: a sequence number taken right after
    the sort already counts rows in order within each partition.  Running
    sums use a window per partition.
    """
    running = running or {}
    sorted_rows = _stable(df.orderBy(*order_by).withColumn(_PID, F.spark_partition_id())
                          .withColumn(_SEQ, F.monotonically_increasing_id()))
    measures: dict[str, Column] = {"__n": F.count(F.lit(1))}
    for outcol, value in running.items():
        measures[f"__s_{outcol}"] = F.sum(value)
    offsets = _offsets(sorted_rows, measures)
    local = F.col(_SEQ) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    out_df = sorted_rows.join(offsets, _PID)
    out_df = out_df.withColumn(out, local + F.col("__n_before") + F.lit(start))
    if running:
        wrun = (Window.partitionBy(_PID).orderBy(_SEQ)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        for outcol, value in running.items():
            out_df = (out_df.withColumn(outcol, F.sum(value).over(wrun) + F.col(f"__s_{outcol}_before"))
                      .withColumnRenamed(f"__s_{outcol}_all", f"{outcol}_total"))
    if count_col:
        out_df = out_df.withColumnRenamed("__n_all", count_col)
    drop = [_PID, _SEQ] + [f"{k}_before" for k in measures] + [f"{k}_all" for k in measures]
    return out_df.drop(*drop)


def file_order(path: str) -> list[Column]:
    """Order of the files of a table: by part number, then by path."""
    return [F.coalesce(F.regexp_extract(path, r"part-(\d+)[^/]*$", 1).try_cast("bigint"), F.lit(-1)), F.col(path)]


def with_input_position(df: DataFrame, out: str = "position", start: int = 1) -> DataFrame:
    """Number rows in input order.

    For a Parquet scan the order is (file, row index within the file), taken
    from the scan's metadata: a row's number is its index plus the rows of the
    files before, so nothing is sorted or shuffled.  Rows that a filter has left
    of a scan have gaps in their indexes and are sorted instead.  Other inputs are
    numbered partition by partition, then within each.
    """
    try:
        located = df.select("*", F.col("_metadata.file_path").alias(_FILE),
                            F.col("_metadata.row_index").alias(_ROW))
    except AnalysisException:
        located = None
    if located is not None:
        files = located.groupBy(_FILE).agg(F.count(F.lit(1)).alias("__n"), F.max(_ROW).alias("__last"))
        if not files.filter(F.col("__n") != F.col("__last") + 1).isEmpty():
            return with_position(located, [*file_order(_FILE), F.col(_ROW)], out=out, start=start).drop(_FILE, _ROW)
        earlier = Window.orderBy(*file_order(_FILE)).rowsBetween(Window.unboundedPreceding, -1)
        before = files.select(_FILE, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
        # One row per file; without the hint, all rows would be shuffled by their file.
        return (located.join(F.broadcast(before), _FILE).withColumn(out, F.col(_ROW) + F.col("__before") + F.lit(start))
                .drop(_FILE, _ROW, "__before"))
    tagged = _stable(df.withColumn(_PID, F.spark_partition_id())
                     .withColumn(_SEQ, F.monotonically_increasing_id()))
    offsets = _offsets(tagged, {"__n": F.count(F.lit(1))})
    local = F.col(_SEQ) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return (tagged.join(offsets, _PID)
            .withColumn(out, local + F.col("__n_before") + F.lit(start))
            .drop(_PID, _SEQ, "__n_before", "__n_all"))


def with_previous(df: DataFrame, group_cols: list[str], order_cols: list[str],
                  carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Attach, for each row, ``carry`` columns of the previous row of its group.

    Groups are ordered by ``order_cols`` (a total order within the group).
    Rows are range-partitioned on (group, order), so a group larger than a
    task is split over several partitions; a row that starts a partition
    takes its predecessor from the last row of the previous non-empty
    partition (one row per partition, broadcast).
    """
    keys = group_cols + order_cols
    sorted_rows = _stable(df.orderBy(*keys).withColumn(_PID, F.spark_partition_id()))
    w = Window.partitionBy(_PID, *group_cols).orderBy(*order_cols)
    local = sorted_rows
    for c in carry:
        local = local.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    local = local.withColumn("__first", F.row_number().over(w) == 1)
    last = sorted_rows.groupBy(_PID).agg(
        F.max(F.struct(*[F.col(k) for k in keys], *[F.col(c).alias(f"__c_{c}") for c in carry])).alias("__last"))
    order_pid = Window.orderBy(_PID)
    # One row per non-empty partition: bounded by the partition count.
    boundary = F.broadcast(last.select(_PID, F.lag("__last").over(order_pid).alias("__before")))
    joined = local.join(boundary, _PID)
    same = F.lit(True)
    for g in group_cols:
        same = same & F.col(f"__before.{g}").eqNullSafe(F.col(g))
    use_boundary = F.col("__first") & F.col("__before").isNotNull() & same
    for c in carry:
        joined = joined.withColumn(
            f"{prefix}{c}", F.when(use_boundary, F.col(f"__before.__c_{c}")).otherwise(F.col(f"{prefix}{c}")))
    return joined.drop(_PID, "__first", "__before")


def assign_surrogate_key(df: DataFrame, name: str = "id", start: int = 1,
                         order_by: list[Column] | None = None) -> DataFrame:
    """Unique, gap-free, increasing ids from ``start``.

    Without ``order_by`` ids follow the input order (file order for a single
    file); with it they follow that total order, so they are reproducible
    whatever the partitioning.
    """
    if order_by:
        return with_position(df, order_by, out=name, start=start)
    return with_input_position(df, out=name, start=start)
