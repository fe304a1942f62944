import pytest

from tradewind import runners

ORDERED = [
    "payment_types_share", "delivery_speed_by_state", "monthly_order_trend",
    "top_products_by_items", "order_status_funnel", "recent_orders", "payment_type_stats",
]


def test_preview_is_actual_distinct_rows(spark, sf001):
    df = runners.preview_orders(spark, sf001)
    rows = df.collect()
    assert len(rows) == 10 and len(set(r.order_id for r in rows)) == 10
    full = spark.read.parquet(f"{sf001}/order_headers.parquet")
    assert df.subtract(full).count() == 0


def test_reports_do_not_depend_on_time_zone(spark, sf001):
    before = runners.delivery_speed_by_state(spark, sf001).collect()
    months = runners.monthly_order_trend(spark, sf001).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert runners.delivery_speed_by_state(spark, sf001).collect() == before
        assert runners.monthly_order_trend(spark, sf001).collect() == months
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_counts_add_up(spark, sf001):
    db_orders = spark.read.parquet(f"{sf001}/order_headers.parquet").count()
    items = spark.read.parquet(f"{sf001}/order_items.parquet").count()
    payments = spark.read.parquet(f"{sf001}/order_payments.parquet").count()
    assert sum(r.n_orders for r in runners.monthly_order_trend(spark, sf001).collect()) == db_orders
    assert sum(r.cnt for r in runners.order_status_funnel(spark, sf001).collect()) == db_orders
    assert sum(r.cnt for r in runners.price_buckets(spark, sf001).collect()) == items
    assert sum(r.cnt for r in runners.payment_types_share(spark, sf001).collect()) == payments
