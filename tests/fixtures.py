"""Small hand-made marketplace tables with the edge cases the reports must
handle: NULL prices, scores, states and purchase times, categories missing
from the lookup or without an English name, a purchase inside a skipped
daylight-saving hour, and ties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tradewind.model import LOAD_ORDER, TABLES


def _ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def _d(s):
    return Decimal(s) if s is not None else None


def rows() -> dict[str, list[tuple]]:
    return {
        "customers": [("c1", "u1", "01001", "sao paulo", "SP"), ("c2", "u2", "20000", "rio", "RJ"),
                      ("c3", "u3", "01002", "sao paulo", "SP"), ("c4", "u4", "99999", None, None)],
        "sellers": [("s1", "11000", "santos", "SP"), ("s2", "32600", "betim", "MG"),
                    ("s3", "80000", "curitiba", "PR")],
        "geolocation": [],
        "product_category_name_translation": [("jogos", "games"), ("telas", "art"), ("sem_nome", None)],
        "products": [(p, c, None, None, None, None, None, None, None)
                     for p, c in [("p1", "jogos"), ("p2", "telas"), ("p3", "nova"), ("p4", None), ("p5", "sem_nome")]],
        "order_headers": [
            ("o1", "c1", "delivered", _ts("2018-01-01 00:00:00"), None, None, _ts("2018-01-03 12:00:00"), None),
            ("o2", "c3", "canceled", _ts("2018-01-31 23:59:59"), None, None, _ts("2018-02-01 23:59:59"), None),
            ("o3", "c2", "delivered", _ts("2017-10-15 00:30:00"), None, None, _ts("2017-10-16 00:30:00"), None),
            ("o4", "c2", "shipped", _ts("2018-03-01 00:00:00"), None, None, None, None),
            ("o5", "c4", "delivered", None, None, None, _ts("2018-03-05 00:00:00"), None),
            ("o6", "c1", "created", _ts("2018-03-02 00:00:00"), None, None, None, None),
        ],
        "order_items": [(o, i, p, s, None, _d(price), None) for o, i, p, s, price in [
            ("o1", 1, "p1", "s1", "49.99"), ("o1", 2, "p1", "s1", "50.00"), ("o2", 1, "p3", "s2", "100.02"),
            ("o3", 1, "p4", "s2", "200.00"), ("o4", 1, "p5", "s1", "500.00"), ("o5", 1, "p2", "s3", None)]],
        "order_payments": [(o, n, t, None, _d(v)) for o, n, t, v in [
            ("o1", 1, "credit_card", "80.00"), ("o1", 2, "voucher", "19.99"), ("o2", 1, "credit_card", "100.01"),
            ("o3", 1, "boleto", "200.00"), ("o4", 1, "credit_card", None), ("o5", 1, None, "10.00")]],
        "order_reviews": [(r, o, s, None, None, None, None) for r, o, s in [
            ("r1", "o1", 5), ("r1", "o2", 4), ("r2", "o1", None), ("r3", None, 1), ("r4", "o3", 1)]],
    }


def dataset(spark, overrides: dict[str, list[tuple]] | None = None) -> dict:
    data = rows()
    data.update(overrides or {})
    return {spec.name: spark.createDataFrame(data[spec.name], TABLES[spec.name].schema) for spec in LOAD_ORDER}
