"""Physical plans: no Python evaluation, no cartesian or nested-loop joins,
filters and column pruning reach the Parquet scan."""

import contextlib
import io

import pytest

from tradewind import runners

BATCH_JOBS = [
    "top_categories_revenue", "top_sellers_revenue", "avg_order_value_by_state", "payment_types_share",
    "delivery_speed_by_state", "review_score_by_category", "monthly_order_trend", "price_buckets",
    "top_products_by_items", "order_status_funnel", "preview_orders", "recent_orders", "payment_type_stats",
    "top_orders_by_value", "monthly_revenue", "category_monthly_revenue", "seller_monthly_revenue",
    "top_products_per_category", "revenue_rollup_state_category", "freight_share_by_category",
    "seller_customer_state_flow", "customer_state_summary", "product_co_purchase_pairs",
    "order_payment_reconciliation", "installments_by_payment_type", "freight_by_weight_band",
    "product_size_by_category", "category_coverage", "status_by_month", "late_delivery_rate_by_state",
    "delivery_milestone_durations", "orders_by_weekday_hour", "seller_dispatch_performance",
    "orders_without_items", "customers_without_orders", "sellers_without_sales",
    "review_score_by_delivery_delay", "review_answer_time_by_score", "review_comment_stats_by_score",
    "repeat_buyers", "customer_cohort_retention", "geolocation_dedup", "zip_prefix_centroids",
    "seller_customer_distance", "city_name_normalisation", "repeated_rows_report", "shared_review_ids",
    "check_not_null", "check_primary_keys", "check_foreign_keys", "validate_constraints",
    "delete_restrict_check", "approx_distinct_buyers_by_month", "approx_price_quantiles_by_category",
    "approx_heavy_hitter_sellers", "sampled_revenue_by_state", "sample_order_items",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_stays_in_the_jvm(spark, sf0001, name):
    text = plan_text(getattr(runners, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in text, op


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    text = plan_text(runners.recent_orders(spark, sf0001))
    assert "PushedFilters: [In(order_status, [delivered,shipped])]" in text
    assert "ReadSchema: struct<order_id:string,order_status:string,order_purchase_timestamp:timestamp_ntz>" in text
    text = plan_text(runners.top_products_by_items(spark, sf0001))
    assert "ReadSchema: struct<product_id:string>" in text


def test_fan_out_is_aggregated_before_joining(spark, sf0001):
    # Reviews meet items only as per-order and per-(order, product) summaries.
    text = plan_text(runners.review_score_by_category(spark, sf0001))
    assert text.count("HashAggregate") >= 6


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_single_partition_exchanges_follow_aggregation(spark, sf0001, name):
    """A single-partition exchange may only move already aggregated rows."""
    import re
    text = plan_text(getattr(runners, name)(spark, sf0001))
    lines = text.split("\n")
    for m in re.finditer(r"\((\d+)\) Exchange\nInput \[\d+\]: [^\n]*\nArguments: SinglePartition", text):
        node = m.group(1)
        below = next(lines[i + 1] for i, line in enumerate(lines) if re.search(rf"Exchange \({node}\)$", line))
        assert "HashAggregate" in below or "ObjectHashAggregate" in below or "SortAggregate" in below, below
