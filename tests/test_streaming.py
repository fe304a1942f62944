"""Streaming jobs restarted half way end equal to the batch reports."""

import time

from pyspark.sql import functions as F

from tradewind.operators.ranking import with_input_position
from tradewind.plans import reports
from tradewind.sources.catalog import open_dataset
from tradewind.sources.store import TableStore
from tradewind.streaming import jobs


def _feed(spark, df, source, parts, start, stop):
    numbered = with_input_position(df, "__pos")
    n = numbered.count()
    size = -(-n // parts)
    for i in range(start, stop):
        (numbered.filter((F.col("__pos") > i * size) & (F.col("__pos") <= (i + 1) * size)).drop("__pos")
         .coalesce(1).write.mode("append").parquet(source))
        time.sleep(0.02)


def test_monthly_orders_stream_with_restart(spark, sf0001, tmp_path):
    orders = open_dataset(spark, sf0001)["order_headers"]
    source, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    store = TableStore(spark, str(tmp_path / "out"))
    _feed(spark, orders, source, 4, 0, 2)
    jobs.stream_monthly_orders(jobs.read_table_stream(spark, "order_headers", source, 1), store, ckpt).awaitTermination()
    _feed(spark, orders, source, 4, 2, 4)
    jobs.stream_monthly_orders(jobs.read_table_stream(spark, "order_headers", source, 1), store, ckpt).awaitTermination()
    from pyspark.sql import types as T
    schema = T.StructType.fromDDL("month timestamp_ntz, n_orders bigint")
    got = [tuple(r) for r in jobs.current_groups(store, "monthly_orders", ["month"], schema).collect()]
    want = sorted(tuple(r) for r in reports.monthly_order_trend(open_dataset(spark, sf0001)).collect())
    got = sorted(got, key=lambda r: (r[0] is None, r[0] or 0))
    want = sorted(want, key=lambda r: (r[0] is None, r[0] or 0))
    assert got == want


def test_items_ingest_exactly_once(spark, sf0001, tmp_path):
    items = open_dataset(spark, sf0001)["order_items"]
    source, ckpt, sink = str(tmp_path / "src"), str(tmp_path / "ckpt"), str(tmp_path / "sink")
    _feed(spark, items, source, 3, 0, 1)
    jobs.stream_items_ingest(jobs.read_table_stream(spark, "order_items", source, 1), sink, ckpt).awaitTermination()
    jobs.stream_items_ingest(jobs.read_table_stream(spark, "order_items", source, 1), sink, ckpt).awaitTermination()
    _feed(spark, items, source, 3, 1, 3)
    jobs.stream_items_ingest(jobs.read_table_stream(spark, "order_items", source, 1), sink, ckpt).awaitTermination()
    landed = spark.read.schema(items.schema).parquet(sink)
    assert landed.exceptAll(items).count() == 0 and items.exceptAll(landed).count() == 0


def test_dedup_reviews_stream(spark, sf0001, tmp_path):
    reviews = open_dataset(spark, sf0001)["order_reviews"]
    resent = reviews.unionByName(reviews.limit(20))
    source, ckpt, sink = str(tmp_path / "src"), str(tmp_path / "ckpt"), str(tmp_path / "sink")
    _feed(spark, resent, source, 3, 0, 3)
    jobs.stream_dedup_reviews(jobs.read_table_stream(spark, "order_reviews", source, 1), sink, ckpt).awaitTermination()
    landed = spark.read.schema(reviews.schema).parquet(sink)
    assert landed.count() == reviews.distinct().count()
    assert landed.exceptAll(reviews.distinct()).count() == 0


def test_hourly_watermark_drops_only_late_rows(spark, tmp_path):
    # Made-up purchase times: three in one hour, jumps of days that close it,
    # then a row for that hour arriving after it was closed and written.
    schema_cols = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                   "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
    import datetime as dt
    def row(i, ts):
        return (f"o{i}", "c", "delivered", ts, None, None, None, None)
    batches = [[row(1, dt.datetime(2018, 1, 1, 10, 5)), row(2, dt.datetime(2018, 1, 1, 10, 50)),
                row(3, dt.datetime(2018, 1, 1, 10, 59))],
               [row(4, dt.datetime(2018, 1, 3, 12, 0))],
               [row(6, dt.datetime(2018, 1, 5, 0, 0))],
               [row(5, dt.datetime(2018, 1, 1, 10, 30))],
               [row(7, dt.datetime(2018, 1, 5, 0, 30))]]
    from tradewind.model import TABLES
    source, ckpt, sink = str(tmp_path / "src"), str(tmp_path / "ckpt"), str(tmp_path / "sink")
    for b in batches:
        spark.createDataFrame(b, TABLES["order_headers"].schema).select(*schema_cols).coalesce(1) \
            .write.mode("append").parquet(source)
        time.sleep(0.02)
    jobs.stream_hourly_orders_watermarked(jobs.read_table_stream(spark, "order_headers", source, 1), sink,
                                          ckpt).awaitTermination()
    rows = spark.read.parquet(sink).collect()
    got = {r.hour: r.n_orders for r in rows}
    assert len(rows) == len(got)
    assert got == {dt.datetime(2018, 1, 1, 10, 0): 3, dt.datetime(2018, 1, 3, 12, 0): 1}


def test_group_upsert_replay_and_compaction(spark, tmp_path):
    from pyspark.sql import types as T
    store = TableStore(spark, str(tmp_path / "out"))
    sink = jobs.GroupUpsert(store, "counts", ["k"], compact_every=2)
    schema = T.StructType.fromDDL("k string, n bigint")
    b0 = spark.createDataFrame([("a", 1), (None, 5)], schema)
    b1 = spark.createDataFrame([("a", 3), ("b", 1)], schema)
    b2 = spark.createDataFrame([("b", 2)], schema)
    sink(b0, 0)
    sink(b1, 1)
    sink(b1, 1)   # a replayed batch writes the same values again
    sink(b2, 2)   # compaction
    got = {r.k: r.n for r in jobs.current_groups(store, "counts", ["k"], schema).collect()}
    assert got == {"a": 3, "b": 2, None: 5}
    assert len(store.segments("counts")) == 1
