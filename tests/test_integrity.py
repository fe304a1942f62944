"""Integrity checks find planted defects and pass clean data; deletes
follow the foreign-key rules."""

from pyspark.sql import functions as F
from tradewind.sources import maintenance
from tradewind.sources.store import TableStore
from tests.fixtures import dataset


def test_backfill_adds_missing_category_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    db = dataset(spark)
    for name in ("products", "product_category_name_translation"):
        store.write(name, db[name])
    first = sorted(tuple(r) for r in maintenance.backfill_category_translation(store).collect())
    second = sorted(tuple(r) for r in maintenance.backfill_category_translation(store).collect())
    assert ("nova", None) in first and len(first) == 4
    assert first == second


def _store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    for name, df in dataset(spark).items():
        store.write(name, df)
    return store


def test_delete_cascade(spark, tmp_path):
    store = _store(spark, tmp_path)
    doomed = spark.createDataFrame([("o1",)], "order_id string")
    counts = {r.table: r.n_rows for r in maintenance.delete_orders(store, doomed).collect()}
    assert counts == {"order_headers": 5, "order_items": 4, "order_payments": 4, "order_reviews": 3}
    assert store.read("order_reviews").filter(F.col("order_id").isNull()).count() == 1


def test_delete_set_null(spark, tmp_path):
    store = _store(spark, tmp_path)
    doomed = spark.createDataFrame([("jogos",)], "product_category_name string")
    products = {r.product_id: r.product_category_name for r in maintenance.delete_categories(store, doomed).collect()}
    assert products["p1"] is None and products["p2"] == "telas" and len(products) == 5
    assert store.read("product_category_name_translation").count() == 2


def test_truncate_cascade(spark, tmp_path):
    store = _store(spark, tmp_path)
    counts = {r.table: r.n_rows for r in maintenance.truncate_cascade(store, ["customers"]).collect()}
    assert counts["customers"] == counts["order_headers"] == counts["order_items"] == 0
    assert counts["order_payments"] == counts["order_reviews"] == 0
    assert counts["sellers"] == 3 and counts["products"] == 5


def test_store_hides_unpublished_segments(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    db = dataset(spark)
    store.write("customers", db["customers"])
    half = store.new_segment_path("customers")
    db["customers"].limit(1).write.parquet(half)
    assert store.read("customers").count() == 4
    store.commit_segment("customers", half, append=True)
    assert store.read("customers").count() == 5
    store.truncate("customers")
    assert store.read("customers").count() == 0
