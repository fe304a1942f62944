import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import dataset
from tradewind.model import TABLES
from tradewind.plans.order_mart import NAME, SCHEMA, order_mart, update_order_mart
from tradewind.sources.buckets import BucketedTable
from tradewind.sources.store import TableStore


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_one_row_per_order(spark):
    found = {r.order_id: r for r in order_mart(dataset(spark)).collect()}
    assert len(found) == 6
    first = found["o1"].asDict()
    assert (first["customer_unique_id"], first["customer_state"], first["n_items"], first["n_sellers"], first["items_value"]) == ("u1", "SP", 2, 1, Decimal("99.99"))
    assert (first["n_payments"], first["paid_value"], first["n_reviews"], first["avg_score"], first["delivery_days"]) == (2, Decimal("99.99"), 2, Decimal("5.00"), Decimal("2.50"))
    assert first["is_late"] is None and first["freight_value"] is None
    last = found["o6"].asDict()
    assert (last["n_items"], last["items_value"], last["n_payments"], last["n_reviews"], last["avg_score"]) == (0, None, 0, 0, None)
    assert found["o5"].items_value is None and found["o5"].delivery_days is None


def test_batches_with_resent_rows_equal_a_new_mart(spark, store):
    db = dataset(spark)
    early = F.col("order_id").isin("o1", "o3", "o4")
    first = {"customers": db["customers"].filter("customer_id <> 'c2'"), "order_headers": db["order_headers"].filter(early),
             "order_items": db["order_items"].filter("order_item_id = 1"), "order_payments": db["order_payments"].filter(early & (F.col("payment_sequential") == 1))}
    second = {**{n: db[n].unionByName(db[n]) for n in ("order_headers", "order_items", "order_payments", "order_reviews")}, "customers": db["customers"].filter("customer_id = 'c2'")}
    update_order_mart(store, first, buckets=4)
    want = rows_of(order_mart(db))
    assert rows_of(update_order_mart(store, second)) == want
    assert rows_of(update_order_mart(store, {"order_reviews": db["order_reviews"]})) == want


def test_only_buckets_of_new_rows_are_written(spark, store):
    db = dataset(spark)
    update_order_mart(store, db, buckets=16)
    before = set(store.segments(NAME))
    payment = spark.createDataFrame([("o1", 3, "voucher", 1, Decimal("1.00"))], TABLES["order_payments"].schema)
    mart = {r.order_id: r for r in update_order_mart(store, {"order_payments": payment}).collect()}
    assert (mart["o1"].n_payments, mart["o1"].paid_value) == (3, Decimal("100.99"))
    changed = BucketedTable(store, NAME, "order_id", SCHEMA).buckets_of(payment.select("order_id"))
    assert len(before - set(store.segments(NAME))) == len(changed) == 1


def test_merge_tells_what_changed(spark, store):
    schema = TABLES["order_headers"].schema
    day = lambda d: dt.datetime(2019, 6, d)
    order = lambda key, status, approved=None: (key, "c", status, day(1), approved, None, None, None)
    table = BucketedTable(store, "order_headers", "order_id", schema, buckets=4)
    table.replace(spark.createDataFrame([order("a", "created"), order("b", "shipped", day(2)), order("c", "created"), order("d", None)], schema))
    extract = spark.createDataFrame([order("a", "approved", day(3)), order("b", "shipped"), order("d", None), order("e", "created")] * 2, schema)
    changes = lambda df: {r.order_id: r.change for r in df.collect()}
    assert changes(table.merge(extract)) == {"a": "updated", "b": "updated", "c": "not_sent", "d": "unchanged", "e": "inserted"}
    stored, version = {r.order_id: r for r in table.read().collect()}, store.version("order_headers")
    assert len(stored) == 5 and stored["b"].order_approved_at is None and stored["a"].order_status == "approved"
    assert changes(table.merge(extract)) == {"a": "unchanged", "b": "unchanged", "c": "not_sent", "d": "unchanged", "e": "unchanged"}
    assert store.version("order_headers") == version


def test_change_after_another_writer_fails(spark, store):
    schema = TABLES["sellers"].schema
    table = BucketedTable(store, "sellers", "seller_id", schema, buckets=2)
    rows = spark.createDataFrame([("s", "1", "x", "SP"), (None, "2", "y", None)], schema)
    table.replace(rows)
    table.replace(rows)
    with pytest.raises(RuntimeError):
        table.replace(rows, after=1)
    assert table.read().count() == 2
