"""Streaming versions of the order, item, payment and review jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradewind.functions.exprs import (
    instant_to_ntz, month_start, ntz_to_instant, round2, rounded_ratio, seconds_between,
)
from tradewind.model import TABLES
from tradewind.sources.store import TableStore


def read_table_stream(spark: SparkSession, table: str, source_dir: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """A table arriving as Parquet files in ``source_dir``, oldest file first."""
    reader = spark.readStream.schema(TABLES[table].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


BATCH = "__batch"


class GroupUpsert:
    """foreachBatch sink: record each batch's updated groups in a stored table.

    Update mode hands over the full current value of every group a batch
    touched.  Those rows are appended with the batch id; the current result
    is, per key, the row of the latest batch (:func:`current_groups`).  A
    write costs the changed groups only, and replaying a batch after a
    failure appends identical rows under the same id, so the result is
    exactly-once.  Every ``compact_every`` batches the table is rewritten
    as its current rows.
    """

    def __init__(self, store: TableStore, table: str, keys: list[str], finish=None,
                 compact_every: int = 20):
        self.store, self.table, self.keys, self.finish = store, table, keys, finish
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.finish:
            batch = self.finish(batch)
        self.store.write(self.table, batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")), append=True)
        if batch_id > 0 and batch_id % self.compact_every == 0:
            current = current_groups(self.store, self.table, self.keys, batch.schema, keep_batch=True)
            self.store.write(self.table, current)


def current_groups(store: TableStore, table: str, keys: list[str], schema, keep_batch: bool = False) -> DataFrame:
    """The latest row of every group in a table written by :class:`GroupUpsert`."""
    from pyspark.sql import types as T
    stored = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType(), True)])
    log = store.read(table, schema=stored)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = (log.groupBy(*keys)
              .agg(F.max_by(F.struct(*values, BATCH), F.col(BATCH)).alias("__row"))
              .select(*keys, *[F.col(f"__row.{v}").alias(v) for v in values], F.col(f"__row.{BATCH}").alias(BATCH)))
    latest = latest.select(*[f.name for f in schema.fields], BATCH)
    return latest if keep_batch else latest.drop(BATCH)


def _aggregate_to_store(agg: DataFrame, store: TableStore, table: str, keys: list[str],
                        checkpoint: str, once: bool, finish=None) -> StreamingQuery:
    sink = GroupUpsert(store, table, keys, finish)
    return _start(agg.writeStream.outputMode("update").foreachBatch(sink), checkpoint, once)


def stream_monthly_orders(orders: DataFrame, store: TableStore, checkpoint: str,
                          once: bool = True) -> StreamingQuery:
    """Orders per purchase month, kept current in ``store`` table ``monthly_orders``."""
    agg = (orders.groupBy(month_start("order_purchase_timestamp").alias("month"))
           .agg(F.count(F.lit(1)).alias("n_orders")))
    return _aggregate_to_store(agg, store, "monthly_orders", ["month"], checkpoint, once)


def stream_seller_daily_revenue(items: DataFrame, orders: DataFrame, store: TableStore,
                                checkpoint: str, once: bool = True) -> StreamingQuery:
    """Item revenue per seller and purchase day; items meet the stored orders."""
    days = orders.select("order_id", F.col("order_purchase_timestamp").cast("date").alias("day"))
    agg = (items.join(days, "order_id").groupBy("seller_id", "day")
           .agg(F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("revenue")))

    def finish(b: DataFrame) -> DataFrame:
        return b.select("seller_id", "day", "n_items", round2("revenue").alias("revenue"))

    return _aggregate_to_store(agg, store, "seller_daily_revenue", ["seller_id", "day"], checkpoint, once,
                               finish)


def stream_review_daily_scores(reviews: DataFrame, store: TableStore, checkpoint: str,
                               once: bool = True) -> StreamingQuery:
    """Review rows, scored rows and mean score per review creation day."""
    agg = (reviews.groupBy(F.col("review_creation_date").cast("date").alias("day"))
           .agg(F.count(F.lit(1)).alias("n_reviews"), F.count("review_score").alias("n_scored"),
                F.sum(F.col("review_score").cast("bigint")).alias("score_sum")))

    def finish(b: DataFrame) -> DataFrame:
        return b.select("day", "n_reviews", "n_scored",
                        rounded_ratio("score_sum", "n_scored", out_type="decimal(10,2)").alias("avg_score"))

    return _aggregate_to_store(agg, store, "review_daily_scores", ["day"], checkpoint, once, finish)


def stream_payment_type_counts(payments: DataFrame, store: TableStore, checkpoint: str,
                               once: bool = True) -> StreamingQuery:
    """Payment rows per payment type."""
    agg = payments.groupBy("payment_type").agg(F.count(F.lit(1)).alias("cnt"))
    return _aggregate_to_store(agg, store, "payment_type_counts", ["payment_type"], checkpoint, once)


def stream_dedup_reviews(reviews: DataFrame, sink_dir: str, checkpoint: str,
                         once: bool = True) -> StreamingQuery:
    """Append each distinct review row once, however often it is resent.

    No watermark: a resend may come at any time, so the state store keeps
    one key per distinct row, spread over the shuffle partitions.  The key
    is a SHA-256 digest of the whole row (NULL and "" kept distinct), so
    state holds 32 bytes per row instead of its comment texts.
    """
    cols = reviews.columns
    row_json = F.to_json(F.struct(*cols), {
        "ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    keyed = reviews.withColumn("__row_key", F.sha2(row_json, 256))
    distinct = keyed.dropDuplicates(["__row_key"]).select(*cols)
    return _start(distinct.writeStream.format("parquet").option("path", sink_dir), checkpoint, once)


def stream_late_delivery_alerts(orders: DataFrame, sink_dir: str, checkpoint: str,
                                once: bool = True) -> StreamingQuery:
    """One alert per order delivered after its estimated date."""
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    alerts = orders.filter(late).select(
        "order_id", "customer_id",
        rounded_ratio(seconds_between("order_delivered_customer_date", "order_estimated_delivery_date"),
                      F.lit(86400), 6, out_type="decimal(20,2)").alias("late_days"))
    return _start(alerts.writeStream.format("parquet").option("path", sink_dir), checkpoint, once)


def stream_items_ingest(items: DataFrame, sink_dir: str, checkpoint: str,
                        once: bool = True) -> StreamingQuery:
    """Land every streamed item row exactly once, repeats kept."""
    return _start(items.writeStream.format("parquet").option("path", sink_dir), checkpoint, once)


def stream_hourly_orders_watermarked(orders: DataFrame, sink_dir: str, checkpoint: str,
                                     delay: str = "1 day", once: bool = True) -> StreamingQuery:
    """Orders per purchase hour; an hour is final once the watermark (latest
    purchase time seen minus ``delay``) passes its end, and later rows for it
    are dropped.  Only final hours are written."""
    timed = (orders.filter(F.col("order_purchase_timestamp").isNotNull())
             .withColumn("event_time", ntz_to_instant("order_purchase_timestamp"))
             .withWatermark("event_time", delay))
    counts = timed.groupBy(F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("n_orders"))
    out = counts.select(instant_to_ntz(F.col("window.start")).alias("hour"), "n_orders")
    return _start(out.writeStream.outputMode("append").format("parquet").option("path", sink_dir),
                  checkpoint, once)
