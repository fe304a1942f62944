"""CSV reading, loading with checks, quarantine and exports."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from tradewind.model import LOAD_ORDER, TABLES
from tradewind.plans import refresh
from tradewind.plans.refresh import MEASURES, refresh_store_and_report
from tradewind.sources import csvio, loader
from tradewind.sources.store import TableStore
from tests.fixtures import dataset

# Made-up review text for the test: commas, doubled quotes, backslash,
# CR/LF, accents and an emoji, plus leading spaces and an empty title.
REVIEWS_CSV = (
    "﻿wrong,names,here,x,y,z,w\r\n"
    'r1,o1,5,"","não, ""ruim""\\\r\nfim 😀",2018-01-10 00:00:00,\r\n'
    "r2,,,,,2018-01-11 00:00:00,2018-01-12 10:00:00\r\n"
    'r3,o3,1,"  spaced",,2018-01-12 00:00:00,2018-01-13 00:00:00'
)


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_read_csv_table_keeps_text(spark, tmp_path):
    p = str(tmp_path / "reviews.csv")
    write(p, REVIEWS_CSV)
    got = [tuple(r) for r in csvio.read_csv_table(spark, TABLES["order_reviews"], p).collect()]
    assert got == [
        ("r1", "o1", 5, "", 'não, "ruim"\\\r\nfim 😀', dt.datetime(2018, 1, 10), None),
        ("r2", None, None, None, None, dt.datetime(2018, 1, 11), dt.datetime(2018, 1, 12, 10)),
        ("r3", "o3", 1, "  spaced", None, dt.datetime(2018, 1, 12), dt.datetime(2018, 1, 13)),
    ]


def test_type_problems(spark, tmp_path):
    p = str(tmp_path / "items.csv")
    write(p, "h\n"
             "o1,1,p1,s1,2018-01-01 00:00:00,abc,1.00\n"
             'o1,2,p1,s1,2018-01-01 00:00:00,"1,5",1.00\n'
             "o1,3,p1,s1,2018-01-01 00:00:00,1.005,1.00\n"
             "o1,4,p1,s1,2018-01-01 00:00:00,NaN,1.00\n"
             "o1,5,p1,s1,2018-01-01,10.00,1.00\n"
             "o1,6,p1,s1,2018-01-01 00:00:00,10.00\n"
             "o1,7,p1,s1,2018-01-01 00:00:00,10.00,1.00,x\n"
             "o1,8,p1,s1,,,\n")
    got = sorted((r.line, r.column, r.value) for r in csvio.check_csv_types(
        spark, {"order_items": (TABLES["order_items"], p)}).collect())
    assert got == [(1, "price", "abc"), (2, "price", "1,5"), (3, "price", "1.005"), (4, "price", "NaN"),
                   (5, "shipping_limit_date", "2018-01-01"),
                   (6, None, "o1,6,p1,s1,2018-01-01 00:00:00,10.00"),
                   (7, None, "o1,7,p1,s1,2018-01-01 00:00:00,10.00,1.00,x")]


def _csv_dir(spark, tmp_path, db, skip=()):
    out = str(tmp_path / "csv")
    for name, df in db.items():
        if name not in skip:
            df.coalesce(1).write.option("header", True).option("escape", '"').option(
                "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(f"{out}/{name}.csv")
    return out


def test_load_order_stop_and_skip(spark, tmp_path):
    db = dataset(spark)
    db["order_items"] = db["order_items"].unionByName(db["order_items"].limit(1))
    csv_dir = _csv_dir(spark, tmp_path, db, skip=("geolocation",))
    store = TableStore(spark, str(tmp_path / "store"))
    got = [tuple(r) for r in loader.load_dataset(spark, csv_dir, store).collect()]
    assert got == [("customers", "loaded", 4), ("sellers", "loaded", 3), ("geolocation", "skipped", 0),
                   ("product_category_name_translation", "loaded", 3), ("products", "loaded", 5),
                   ("order_headers", "loaded", 6), ("order_items", "failed", 0),
                   ("order_payments", "not_tried", 0), ("order_reviews", "not_tried", 0)]
    with pytest.raises(FileNotFoundError):
        loader.load_dataset(spark, str(tmp_path / "missing"), store)


def test_reload_and_review_ids(spark, tmp_path):
    csv_dir = _csv_dir(spark, tmp_path, dataset(spark))
    store = TableStore(spark, str(tmp_path / "store"))
    first = [tuple(r) for r in loader.load_dataset(spark, csv_dir, store).collect()]
    assert all(s == "loaded" for _, s, _ in first)
    again = [tuple(r) for r in loader.load_dataset(spark, csv_dir, store).collect()]
    assert again[0] == ("customers", "failed", 4)
    refreshed = [tuple(r) for r in loader.load_dataset(spark, csv_dir, store, truncate=True).collect()]
    assert refreshed == first
    ids = sorted(r.id for r in store.read("order_reviews").collect())
    assert ids == [1, 2, 3, 4, 5]
    loader.append_reviews(store, dataset(spark)["order_reviews"])
    assert sorted(r.id for r in store.read("order_reviews").collect()) == list(range(1, 11))


def test_quarantine_counts(spark, tmp_path):
    db = dataset(spark)
    items = db["order_items"]
    extra = spark.createDataFrame(
        [("o1", 1, "p1", "s1", None, Decimal("49.99"), None),   # identical copy: one kept
         ("o2", 1, "p9", "s2", None, None, None),               # same key, different row
         ("o9", 1, "p1", "s1", None, None, None),               # order missing
         (None, 1, "p1", "s1", None, None, None)], items.schema)
    db["order_items"] = items.unionByName(extra)
    store = TableStore(spark, str(tmp_path / "store"))
    got = {(r.table, r.reason): r.n_rows for r in loader.load_with_quarantine(spark, db, store).collect()}
    assert got[("order_items", "kept")] == 5
    assert got[("order_items", "duplicate_key")] == 3
    assert got[("order_items", "missing_parent")] == 1
    assert got[("order_items", "null_required")] == 1
    assert got[("order_reviews", "kept")] == 5
    total = sum(v for (t, _), v in got.items() if t == "order_items")
    assert total == items.count() + extra.count()


def test_export_round_trip(spark, tmp_path):
    # Made-up text with separators, quotes, line breaks and spaces.
    df = spark.createDataFrame([("a", "", None, 'x,"y"\r\nz'), ("b", "  ", "t", None)],
                               "k string, e string, n string, t string")
    out = str(tmp_path / "export")
    csvio.export_csv(df, out)
    csvio.export_csv(df.orderBy("k"), out)
    back = [tuple(r) for r in csvio.read_export(spark, out, df.columns).collect()]
    assert back == [("a", "", None, 'x,"y"\r\nz'), ("b", "  ", "t", None)]


def test_single_file_export_and_store_folder(spark, tmp_path):
    df = spark.range(0, 1000).selectExpr("cast(id as string) as k").repartition(5)
    out = str(tmp_path / "one")
    csvio.export_csv(df.orderBy("k"), out, single_file=True)
    assert len([p for p in os.listdir(out) if p.startswith("part-")]) == 1
    csv_dir = _csv_dir(spark, tmp_path, dataset(spark))
    folder = str(tmp_path / "store-folder")
    got = [tuple(r) for r in loader.load_dataset(spark, csv_dir, folder).collect()]
    assert got[0] == ("customers", "loaded", 4)
    assert TableStore(spark, folder).read("customers").count() == 4


def test_reasons_of_a_failed_load(spark, tmp_path):
    db = dataset(spark)
    csv_dir = _csv_dir(spark, tmp_path, db, skip=("order_items",))
    write(f"{csv_dir}/order_items.csv",
          "h\n"
          "o1,1,p1,s1,,1.00,\n"
          "o1,01,p1,s1,,2.00,\n"
          "o1,2,p7,s1,,x,\n"
          "o2,2,p7,,,y,\n"
          ",3,p1,s1,,,\n"
          "o9,,p8,s1,,,\n"
          "o1,5,p1\n")
    store = TableStore(spark, str(tmp_path / "store"))
    found = {(r.rule, r.column): (r.table, r.n_rows, r.example) for r in loader.explain_failed_load(spark, csv_dir, store).collect()}
    item = lambda n, example: ("order_items", n, example)
    assert found == {
        ("type", "price"): item(2, "x"), ("type", None): item(1, "o1,5,p1"),
        ("required", "order_id"): item(1, None), ("required", "order_item_id"): item(1, None), ("required", "seller_id"): item(1, None),
        ("primary_key", "order_id|order_item_id"): item(2, "o1|1"),
        ("foreign_key", "order_id"): item(1, "o9"), ("foreign_key", "product_id"): item(3, "p7")}
    assert store.count("order_headers") == 6 and store.count("order_items") == 0
    # Against stored rows each key of a second load is a repeated one.
    again = loader.explain_failed_load(spark, csv_dir, store).collect()
    assert [tuple(r) for r in again] == [("customers", "primary_key", "customer_id", 4, "c1")]


def test_no_reasons_without_a_failure(spark, tmp_path):
    csv_dir = _csv_dir(spark, tmp_path, dataset(spark))
    assert loader.explain_failed_load(spark, csv_dir, str(tmp_path / "store")).count() == 0


def _delivery(spark, tmp_path):
    """Files with a resent item, one of an unknown product and one whose price isn't a number."""
    csv_dir = _csv_dir(spark, tmp_path, dataset(spark), skip=("order_items", "geolocation"))
    write(f"{csv_dir}/order_items.csv",
          "h\n" + "o1,1,p1,s1,,49.99,\n" * 2 + "o1,2,p1,s1,,50.00,\no2,1,p3,s2,,100.02,\no3,1,p4,s2,,200.00,\no4,1,p9,s1,,500.00,\no5,1,p2,s3,,ten,\n")
    return csv_dir


def test_refresh_ends_in_reports(spark, tmp_path):
    csv_dir, store, out = _delivery(spark, tmp_path), TableStore(spark, str(tmp_path / "store")), str(tmp_path / "exports")
    loader.load_dataset(spark, _csv_dir(spark, tmp_path / "earlier", dataset(spark)), store)
    first = [tuple(r) for r in refresh_store_and_report(spark, csv_dir, store, out).collect()]
    assert ("top_categories_revenue", 1, "(unknown)", Decimal("300.02")) in first
    assert ("monthly_order_trend", 1, "2017-10-01 00:00:00", Decimal("1.00")) in first
    assert {r[0] for r in first} == set(MEASURES) - {"review_score_by_category"}
    rejected = {(r.table, r.reason) for r in store.read("quarantine").collect()}
    assert rejected == {("order_items", "type"), ("order_items", "duplicate_key"), ("order_items", "missing_parent")}
    assert store.count("order_items") == 4 and store.count("product_category_name_translation") == 4
    for name in MEASURES:
        assert csvio.read_export(spark, f"{out}/{name}", ["a", "b"]).count() == sum(r[0] == name for r in first)
    assert [tuple(r) for r in refresh_store_and_report(spark, csv_dir, store, out).collect()] == first
    assert store.read("quarantine").count() == 3


def test_no_reports_if_a_constraint_is_violated(spark, tmp_path, monkeypatch):
    violated = spark.createDataFrame([("products_pkey", 2)], "constraint string, n_violations bigint")
    monkeypatch.setattr(refresh, "validate_constraints", lambda db: violated)
    with pytest.raises(ValueError, match="products_pkey"):
        refresh_store_and_report(spark, _delivery(spark, tmp_path), TableStore(spark, str(tmp_path / "store")), str(tmp_path / "exports"))
    assert not (tmp_path / "exports").exists()


def test_preview_pairs_equal_rows_off(spark, tmp_path):
    db = dataset(spark)
    store = TableStore(spark, str(tmp_path / "store"))
    loader.load_dataset(spark, _csv_dir(spark, tmp_path / "earlier", db), store)
    versions = {name: store.version(name) for name in TABLES}
    customers = db["customers"].filter("customer_id <> 'c1'").replace("rio", "Rio", "customer_city")
    reviews = db["order_reviews"].unionByName(db["order_reviews"].filter("review_id = 'r3'"))
    delivery = _csv_dir(spark, tmp_path / "later", {**db, "customers": customers, "order_reviews": reviews})
    found = {r.table: tuple(r)[1:] for r in refresh.preview_refresh(spark, delivery, store).collect()}
    assert found["customers"] == (4, 3, 2, 2, 1, 1)
    assert found["order_reviews"] == (5, 6, 5, 0, 1, None)
    assert found["geolocation"] == (0, 0, 0, 0, 0, None)
    assert found["order_items"] == (6, 6, 6, 0, 0, 0)
    assert versions == {name: store.version(name) for name in TABLES}


def test_numbering_lines_does_not_shuffle_them(spark, tmp_path):
    spec = TABLES["sellers"]
    (tmp_path / "s.csv").write_text("a,b,c,d\n" + "".join(f"s{i},1,x,SP\n" for i in range(9)))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for files too large to be sent to every task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = csvio.read_csv_strings(spark, spec, str(tmp_path / "s.csv"))
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
        assert {r.seller_id: r[csvio.LINE] for r in lines.collect()} == {f"s{i}": i + 1 for i in range(9)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_quarantine_compares_only_rows_with_repeated_keys(spark, tmp_path, monkeypatch):
    seller = lambda key, city="x": (key, "1", city, "SP")
    rows = [seller(f"s{i}") for i in range(20)] + [seller("s1"), seller("s2", "y"), seller(None)]
    db = {spec.name: spark.createDataFrame(rows if spec.name == "sellers" else [], spec.schema) for spec in LOAD_ORDER}
    compared, split = [], loader._split_duplicates
    monkeypatch.setattr(loader, "_split_duplicates", lambda df, key: compared.append(df.count()) or split(df, key))
    store = TableStore(spark, str(tmp_path / "store"))
    found = {(r.table, r.reason): r.n_rows for r in loader.load_with_quarantine(spark, db, store).collect() if r.n_rows}
    assert found == {("sellers", "kept"): 19, ("sellers", "duplicate_key"): 3, ("sellers", "null_required"): 1}
    assert sum(compared) == 4


def test_load_writes_rows_once(spark, tmp_path, monkeypatch):
    csv_dir = _csv_dir(spark, tmp_path, dataset(spark))
    store, written = TableStore(spark, str(tmp_path / "store")), []
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: written.append(path) or write_parquet(self, path, *a, **k))
    loader.load_dataset(spark, csv_dir, store)
    for spec in LOAD_ORDER:
        assert len([p for p in written if f"/{spec.name}" in p]) == (2 if spec.surrogate_key else 1), spec.name


def test_files_without_rows_load(spark, tmp_path):
    os.makedirs(tmp_path / "csv" / "customers.csv")
    write(str(tmp_path / "csv" / "sellers.csv"), "seller_id,zip,city,state\n")
    got = loader.load_dataset(spark, str(tmp_path / "csv"), TableStore(spark, str(tmp_path / "store"))).take(2)
    assert [tuple(r) for r in got] == [("customers", "loaded", 0), ("sellers", "loaded", 0)]


def test_refused_lines_leave_no_rows(spark, tmp_path):
    # Made-up lines: a state code that is too long, and a field too many.
    for line in ("s1,01001,sao paulo,SPX", "s1,01001,sao paulo,SP,x"):
        write(str(tmp_path / "csv" / "sellers.csv"), f"seller_id,zip,city,state\n{line}\n")
        store = TableStore(spark, str(tmp_path / "store"))
        outcome = loader.load_table(spark, store, TABLES["sellers"], str(tmp_path / "csv" / "sellers.csv"))
        assert (outcome.status, outcome.n_rows, outcome.problems["type"]) == ("failed", 0, 1)
        assert not list((tmp_path / "store" / "sellers").glob("seg-*"))
