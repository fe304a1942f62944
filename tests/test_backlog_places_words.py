"""Waiting orders, misplaced coordinates, review words and questions in SQL."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.fixtures import dataset
from tests.helpers import assert_same, duck
from tradewind import runners
from tradewind.plans import backlog, geography, operations
from tradewind.plans.questions import answer_sql_question
from tradewind.reference_sql import reference_sql

JOBS = {"open_orders_by_day": runners.open_orders_by_day, "misplaced_coordinates": runners.misplaced_coordinates,
        "review_words_by_score": runners.review_words_by_score, "answer_sql_question": answer_sql_question}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_same_as_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(JOBS[name](spark, data_dir), duck(data_dir).execute(reference_sql()[name]).fetchall(), ordered=False)


def test_orders_stand_at_their_furthest_milestone(spark):
    at = lambda day, hour=12: None if day is None else dt.datetime(2019, 1, day, hour)
    order = lambda key, status, *days: (key, "c", status, *map(at, days), None)
    db = dataset(spark, {"order_headers": [
        order("in-turn", "delivered", 1, 2, 4, 6),
        order("approval-after-handover", None, 1, 5, 3, None),
        order("no-purchase-time", "shipped", None, 2, None, None),
        order("all-on-one-day", "delivered", 3, 3, 3, 3),
        order("left-out", " Canceled ", 1, 9, None, None),
        order("left-out-too", "DELIVERED", 1, 9, None, None)]})
    found = [(r.day.day, r.n_purchased, r.n_approved, r.n_shipped) for r in backlog.open_orders_by_day(db).orderBy("day").collect()]
    assert found == [(1, 2, 0, 0), (2, 1, 2, 0), (3, 0, 2, 1), (4, 0, 1, 2), (5, 0, 1, 2), (6, 0, 1, 1)]
    assert backlog.open_orders_by_day(dataset(spark, {"order_headers": []})).count() == 0


def test_middle_of_a_state_is_its_median(spark):
    point = lambda prefix, lat, lng, state, city="x": (prefix, None if lat is None else Decimal(lat), Decimal(lng), city, state)
    rows = [point("1", 0, 0, "SP"), point("2", 2, 0, "sp "), point("3", 4, 0, "SP"), point(None, 40, 0, "SP")]
    rows += [point("1", 0, 0, "SP", "other")] * 50 + [point("9", None, 0, "SP"), point("9", 80, 0, None), point("5", 40, 0, "RJ")]
    found = geography.misplaced_coordinates(dataset(spark, {"geolocation": rows})).collect()
    assert [(r.zip_prefix, r.state, r.n_rows) for r in found] == [(None, "SP", 1)]
    assert found[0].km == pytest.approx(6371 * 3.141592653589793 / 180 * 37)


def test_words_count_once_in_a_review(spark):
    # Made-up messages for the test.
    rows = [("r", "o", score, None, text, None, None) for score, text in [
        (1, "Ruim! ruim, RUIM"), (5, "ótimo2bom\r\nÓtimo"), (2, "otimo 😀 bom"), (None, "ruim"), (4, None), (4, "123 !")]]
    found = {r.word: (r.n_reviews, r.n_low, r.avg_score) for r in operations.review_words_by_score(dataset(spark, {"order_reviews": rows})).collect()}
    assert found == {"ruim": (1, 1, Decimal("1.00")), "ótimo": (1, 0, Decimal("5.00")), "otimo": (1, 1, Decimal("2.00")), "bom": (2, 1, Decimal("3.50"))}


def test_any_question_over_any_folder(spark, sf0001, odd):
    question = "SELECT count(*) AS n FROM Order_Items i LEFT ANTI JOIN PRODUCTS p ON i.product_id = p.product_id"
    first, second = answer_sql_question(spark, sf0001, question), answer_sql_question(spark, odd, question)
    for found, folder in ((first, sf0001), (second, odd)):
        assert [tuple(r) for r in found.collect()] == duck(folder).execute(question.replace("LEFT ANTI", "ANTI")).fetchall()
