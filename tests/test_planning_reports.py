"""Cash flow, growth, delivery promises, recommendations and cleaned copies."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from tests.fixtures import dataset
from tests.helpers import assert_same, duck
from tradewind import runners
from tradewind.plans import cash_flow, cleaning, growth, promises, recommendations
from tradewind.reference_sql import reference_sql
from tradewind.sources.store import TableStore

JOBS = {"installment_cash_flow": runners.installment_cash_flow, "revenue_growth_drivers": runners.revenue_growth_drivers,
        "delivery_promise_by_route": runners.delivery_promise_by_route, "recommend_products": runners.recommend_products,
        "clean_dataset": cleaning.clean_dataset}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_same_as_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(JOBS[name](spark, data_dir), duck(data_dir).execute(reference_sql()[name]).fetchall(), ordered=False)


def order(key, customer="c1", bought=None, arrived=None, promised=None, status="delivered"):
    return key, customer, status, bought, None, None, arrived, promised


def item(key, product, price, number=1, seller="s1"):
    return key, number, product, seller, None, None if price is None else Decimal(price), None


def test_installments_add_up_to_the_payment(spark):
    orders = [order("a", bought=dt.datetime(2018, 11, 30, 23)), order("b", bought=dt.datetime(2019, 3, 1)), order("undated")]
    payments = [("a", 1, "card", 3, Decimal("100.00")), ("a", 1, "card", 3, Decimal("100.00")), ("b", 1, "card", 0, Decimal("5.00")),
                ("b", 2, "card", None, None), ("undated", 1, "card", 1, Decimal("9.00")), ("unknown", 1, "card", 1, Decimal("9.00"))]
    found = cash_flow.installment_cash_flow(dataset(spark, {"order_headers": orders, "order_payments": payments})).orderBy("month").collect()
    assert [(r.month.month, *map(str, r[1:])) for r in found] == [
        (11, "100.00", "33.33", "66.67"), (12, "0.00", "33.34", "33.33"), (1, "0.00", "33.33", "0.00"), (2, "0.00", "0.00", "0.00"), (3, "5.00", "5.00", "0.00")]
    assert cash_flow.installment_cash_flow(dataset(spark, {"order_payments": []})).count() == 0


def test_growth_is_split_into_volume_price_and_mix(spark):
    orders = [order("old", bought=dt.datetime(2018, 5, 1)), order("new", bought=dt.datetime(2019, 5, 1))]
    items = [item("old", "p1", "10"), item("old", "p1", "10", 2), item("new", "p1", "12", 1), item("new", "p1", "12", 2), item("new", "p1", "12", 3),
             item("new", "p2", "7", 4), item("old", "p2", None, 5), item("old", "no-such-product", "9", 6)]
    found = {r.category: tuple(map(float, r[1:])) for r in growth.revenue_growth_drivers(dataset(spark, {"order_headers": orders, "order_items": items})).collect()}
    assert found == {"games": (2, 3, 20, 36, 10, 6, 0), "art": (0, 1, 0, 7, 7, 0, 0)}


def test_promise_covers_the_share_of_orders(spark):
    day = lambda n, hour=0: dt.datetime(2019, 1, 1, hour) + dt.timedelta(days=n)
    # Nineteen orders arrive at the midnight after one day, the twentieth in the tenth day.
    orders = [order(f"o{i}", bought=day(0, 15), arrived=day(1), promised=day(4)) for i in range(19)] + [order("late", bought=day(0, 15), arrived=day(9, 1), promised=day(4))]
    items = [item(r[0], "p1", "1", n) for r in orders for n in (1, 2)] + [item("late", "p1", "1", 3, "s2"), item("late", "p1", "1", 4, "unknown")]
    db = dataset(spark, {"order_headers": orders, "order_items": items})
    found = sorted(map(tuple, promises.delivery_promise_by_route(db).collect()))
    assert found == [("MG", "SP", 1, 10, Decimal("4.00"), Decimal("100.00")), ("SP", "SP", 20, 1, Decimal("4.00"), Decimal("5.00"))]
    assert {r.safe_days for r in promises.delivery_promise_by_route(db, share=96).collect()} == {10}


def test_buyers_of_the_same_products_get_the_same_answer(spark):
    bought = {"u1": "ab", "u2": "abc", "u3": "ad", "u4": "a", "u5": "a", "u6": "z"}
    customers = [(f"c-{u}", u, None, None, None) for u in bought] + [("c-none", None, None, None, None)]
    orders = [order(f"o-{u}", f"c-{u}") for u in [*bought, "none"]]
    items = [item(f"o-{u}", p, "1", n) for u, products in bought.items() for n, p in enumerate(products + products[0])] + [item("o-none", "a", "1"), item("o-none", "e", "1", 2)]
    db = dataset(spark, {"customers": customers, "order_headers": orders, "order_items": items})
    found = {}
    for r in recommendations.recommend_products(db, n=2).orderBy("customer_unique_id", "position").collect():
        found.setdefault(r.customer_unique_id, []).append((r.product_id, r.score))
    assert found == {"u1": [("c", 2), ("d", 1)], "u2": [("d", 1)], "u3": [("b", 2), ("c", 1)], "u4": [("b", 2), ("c", 1)], "u5": [("b", 2), ("c", 1)]}


def test_best_sellers_links_are_not_all_gone_through_for_each_buyer(spark, monkeypatch):
    bought = {f"u{i}": {"h", f"x{i}"} | ({"g"} if i % 10 < 2 else set()) | ({f"x{i + 5}"} if i % 10 == 1 else set()) for i in range(200)}
    bought |= {"one-h": {"h"}, "one-g": {"g"}, "both": {"g", "h"}}
    db = dataset(spark, {"customers": [(f"c-{u}", u, None, None, None) for u in bought], "order_headers": [order(f"o-{u}", f"c-{u}") for u in bought],
                         "order_items": [item(f"o-{u}", p, "1", n) for u, products in bought.items() for n, p in enumerate(sorted(products))]})
    buyers = Counter(p for products in bought.values() for p in products)
    links = Counter((p, q) for products in bought.values() for p in products for q in products if p != q)
    expected = set()
    for u, products in bought.items():
        scores = {q: sum(links[p, q] for p in products) for q in buyers if q not in products}
        best = sorted((q for q in scores if scores[q]), key=lambda q: (-scores[q], -buyers[q], q))[:3]
        expected |= {(u, position, q, scores[q]) for position, q in enumerate(best, 1)}
    found, leading = [], recommendations._leading_links
    monkeypatch.setattr(recommendations, "_leading_links", lambda *a: found.append(leading(*a)) or found[-1])
    assert set(map(tuple, recommendations.recommend_products(db, n=3).collect())) == expected
    # All links of all sets are over 40,000.
    assert 0 < found[0].count() < 8000


def test_cleaning_twice_changes_nothing_more(spark, tmp_path):
    product = lambda key, category: (key, category, *[None] * 7)
    db = dataset(spark, {
        "customers": [("c1", "u1", "1", "x", " sp"), ("c1", "u1", "1", "x", "SP"), ("c2", None, None, None, None), ("c2", None, None, None, None)],
        "product_category_name_translation": [("Jogos", "games"), ("jogos", "games"), ("telas ", "art")],
        "products": [product("p1", " JOGOS"), product("p2", "jogos"), product("p3", "telas"), product("p4", "other "), product("p5", None)]})
    first, second = TableStore(spark, str(tmp_path / "first")), TableStore(spark, str(tmp_path / "second"))
    found = {(r.table, r.fix): r.n_rows for r in cleaning.clean_tables(db, first).collect()}
    assert len(found) == 14
    assert {k: n for k, n in found.items() if n} == {("customers", "customer_state"): 1, ("customers", "repeated_rows"): 2, ("products", "product_category_name"): 2}
    assert {r.product_id: r.product_category_name for r in first.read("products").collect()} == {"p1": "Jogos", "p2": "jogos", "p3": "telas ", "p4": "other ", "p5": None}
    assert not any(r.n_rows for r in cleaning.clean_tables(first.dataset(register_views=False), second).collect())
