"""Invariants: the lookup backfill changes no category report, and results
do not depend on how the work is partitioned."""

import pytest

from tradewind import runners
from tradewind.plans import reports
from tradewind.sources import maintenance
from tradewind.sources.store import TableStore, copy_into_store


def test_backfill_leaves_category_revenue_unchanged(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    copy_into_store(spark, sf001, store, ["products", "product_category_name_translation", "order_items"])
    before = [tuple(r) for r in reports.top_categories_revenue(store.dataset(register_views=False)).collect()]
    maintenance.backfill_category_translation(store)
    after = [tuple(r) for r in reports.top_categories_revenue(store.dataset(register_views=False)).collect()]
    assert before == after


JOBS = ["top_categories_revenue", "avg_order_value_by_state", "delivery_speed_by_state",
        "review_score_by_category", "seller_revenue_pareto", "customer_rfm_scores", "purchase_gaps",
        "top_products_per_category", "product_co_purchase_pairs", "sample_order_items"]


@pytest.mark.parametrize("name", JOBS)
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    def run():
        rows = [tuple(r) for r in getattr(runners, name)(spark, sf001).collect()]
        return sorted(rows, key=repr)

    base = run()
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert run() == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
