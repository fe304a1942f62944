"""Reports on hand-made tables, row for row and in order."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tradewind.plans import reports
from tests.fixtures import dataset

UNK = "(unknown)"


def got(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(params=["UTC", "America/Sao_Paulo"])
def db(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield dataset(spark)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_top_categories_revenue(db):
    assert got(reports.top_categories_revenue(db)) == [("art", None), (UNK, D("800.02")), ("games", D("99.99"))]


def test_top_sellers_revenue(db):
    assert got(reports.top_sellers_revenue(db)) == [
        ("s3", "curitiba", "PR", None), ("s1", "santos", "SP", D("599.99")), ("s2", "betim", "MG", D("300.02"))]


def test_avg_order_value_rounds_half_away(db):
    assert got(reports.avg_order_value_by_state(db)) == [(None, None), ("RJ", D("350.00")), ("SP", D("100.01"))]


def test_payment_types_share(db):
    assert got(reports.payment_types_share(db)) == [
        ("credit_card", 3, D("50.00")), ("boleto", 1, D("16.67")), ("voucher", 1, D("16.67")), (None, 1, D("16.67"))]


def test_delivery_speed_ignores_daylight_saving(db):
    assert got(reports.delivery_speed_by_state(db)) == [("RJ", D("1.00")), ("SP", D("1.75")), (None, None)]


def test_review_score_counts_review_item_pairs(db):
    assert got(reports.review_score_by_category(db, min_reviews=1)) == [("games", D("5.00"), 4), (UNK, D("2.50"), 2)]
    assert got(reports.review_score_by_category(db, min_reviews=3)) == [("games", D("5.00"), 4)]


def test_monthly_order_trend(db):
    m = dt.datetime
    assert got(reports.monthly_order_trend(db)) == [
        (m(2017, 10, 1), 1), (m(2018, 1, 1), 2), (m(2018, 3, 1), 2), (None, 1)]


def test_price_buckets_edges_and_null(db):
    assert got(reports.price_buckets(db)) == [
        (">= 500", 2), ("100–200", 1), ("200–500", 1), ("50–100", 1), ("< 50", 1)]


def test_top_products_ties_by_id(db):
    assert got(reports.top_products_by_items(db)) == [("p1", 2), ("p2", 1), ("p3", 1), ("p4", 1), ("p5", 1)]


def test_order_status_funnel(db):
    assert got(reports.order_status_funnel(db)) == [("delivered", 3), ("canceled", 1), ("created", 1), ("shipped", 1)]


def test_preview_limit_above_table_size(db):
    assert sorted(r.order_id for r in reports.preview_table(db, "order_headers", 10).collect()) == [
        "o1", "o2", "o3", "o4", "o5", "o6"]


def test_recent_orders_null_first(db):
    assert [r.order_id for r in reports.recent_orders(db).collect()] == ["o5", "o4", "o1", "o3"]


def test_payment_type_stats(db):
    assert got(reports.payment_type_stats(db)) == [
        ("credit_card", 3, D("90.01"), D("80.00"), D("100.01")),
        ("boleto", 1, D("200.00"), D("200.00"), D("200.00")),
        ("voucher", 1, D("19.99"), D("19.99"), D("19.99")),
        (None, 1, D("10.00"), D("10.00"), D("10.00"))]


def test_top_orders_by_value(db):
    assert got(reports.top_orders_by_value(db)) == [
        ("o5", None, None), ("o4", "RJ", D("500.00")), ("o3", "RJ", D("200.00")),
        ("o2", "SP", D("100.02")), ("o1", "SP", D("99.99"))]


def test_run_reports_default_batch(db):
    out = reports.run_reports(db)
    assert list(out) == ["top_categories_revenue", "payment_types_share", "delivery_speed_by_state"]
    with pytest.raises(KeyError):
        reports.run_reports(db, ["no_such_report"])
