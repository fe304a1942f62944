"""Installments by order value, written reviews and late dispatch on hand-made rows."""

import datetime as dt
from decimal import Decimal as D

from tradewind.plans import operations, reports, sales


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_payment_installment_value_bands(spark):
    db = {"order_items": spark.createDataFrame([("a", D("50.00")), ("b", D("499.99")), ("b", D("0.01")), ("c", None)], "order_id string, price decimal(18,2)"),
          "order_payments": spark.createDataFrame(
              [("a", "card", 1, D("9.00")), ("a", "card", 2, None), ("b", "card", None, D("5.00")), ("c", None, 3, D("1.00")), ("z", None, 0, D("2.00"))],
              "order_id string, payment_type string, payment_installments int, payment_value decimal(18,2)")}
    assert rows(sales.payment_installment_value_bands(db)) == [
        ("50–100", "card", 2, D("9.00"), D("1.50")), (">= 500", "card", 1, D("5.00"), None), ("unknown", None, 2, D("3.00"), D("1.50"))]
    assert rows(reports.price_buckets(db, (50, 60))) == [("50–60", 1), ("< 50", 1), (">= 60", 2)]


def test_category_review_text_rate(spark):
    db = {"order_reviews": spark.createDataFrame([("a", "good"), ("a", "  \n"), ("b", None), ("x", "lost")], "order_id string, review_comment_message string"),
          "order_headers": spark.createDataFrame([("a",), ("b",)], "order_id string"),
          "order_items": spark.createDataFrame([("a", "p"), ("a", "p"), ("b", "q"), ("x", "p")], "order_id string, product_id string"),
          "products": spark.createDataFrame([("p", "jogos"), ("q", None)], "product_id string, product_category_name string"),
          "product_category_name_translation": spark.createDataFrame([("jogos", "games")], "product_category_name string, product_category_name_english string")}
    assert rows(sales.category_review_text_rate(db)) == [("(unknown)", 1, 0, D("0.00")), ("games", 4, 2, D("50.00"))]


def test_seller_state_dispatch_lateness(spark):
    day = lambda d, h=0: dt.datetime(2018, 5, d, h)
    db = {"order_headers": spark.createDataFrame([("a", day(3), day(5)), ("b", None, day(6)), ("c", day(3), None)], "order_id string, order_purchase_timestamp timestamp_ntz, order_delivered_carrier_date timestamp_ntz"),
          "order_items": spark.createDataFrame([("a", "s", day(5)), ("a", "s", day(4, 23)), ("a", "s", None), ("b", "s", day(5)), ("c", "s", day(1)), ("a", "gone", day(1))], "order_id string, seller_id string, shipping_limit_date timestamp_ntz"),
          "sellers": spark.createDataFrame([("s", "SP")], "seller_id string, seller_state string")}
    assert rows(operations.seller_state_dispatch_lateness(db)) == [("SP", None, 1, 1, D("100.00")), ("SP", dt.datetime(2018, 5, 1), 2, 1, D("50.00"))]
