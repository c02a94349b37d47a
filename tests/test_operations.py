"""Reports for running the marketplace, on small rows with known answers."""

from __future__ import annotations

from decimal import Decimal

import pytest

from martlake import entities as E
from martlake.operators.cities import city_spelling, plain_form, standardize_cities
from martlake.plans.reports import operations
from tests.frames import frame, money, ts


@pytest.mark.parametrize("typed, state, spelling", [
    ("  São   Paulo - sp ", "SP", "São Paulo"), ("Rio-RJ", "RJ", "Rio"), ("Rio - RJ", "SP", "Rio - RJ"),
    ("Grasp", "SP", "Grasp"), ("- SP", "SP", ""), ("Rio - ", "", "Rio -"), ("Rio - RJ", None, "Rio - RJ")])
def test_spelling_drops_the_state_code_and_spare_spaces(typed, state, spelling):
    assert city_spelling(typed, state) == spelling


def test_plain_form_is_shared_by_all_spellings():
    assert {plain_form(s) for s in ("São Paulo", "SAO PAULO", "saopaulo", "São Paulo")} == {"saopaulo"}


def test_most_frequent_spelling_wins_within_its_state(spark):
    person = lambda i, city, state: dict(customer_id=i, customer_city=city, customer_state=state)
    place = lambda city, state: dict(geolocation_city=city, geolocation_state=state)
    got = standardize_cities(
        frame(spark, E.CUSTOMERS, [person("1", "SAO PAULO", "SP"), person("2", None, "SP"), person("3", "sao paulo", "RJ"),
                                   person("4", "Sao Paulo", None), person("5", " - sp", "SP")]),
        frame(spark, E.SELLERS, [dict(seller_id="1", seller_city="saopaulo - SP", seller_state="SP")]),
        frame(spark, E.GEOLOCATION, [place("São Paulo", "SP"), place("São  Paulo", "SP"), place("SAO PAULO", "SP"), place("Rio", "RJ")]))
    assert {(r["party"], r["party_id"]): r["city"] for r in got.collect()} == {
        ("customer", "1"): "SAO PAULO", ("customer", "2"): None, ("customer", "3"): "sao paulo",
        ("customer", "4"): "Sao Paulo", ("customer", "5"): None, ("seller", "1"): "SAO PAULO"}


def test_installments_add_up_to_the_payment(spark):
    pay = lambda o, n, v: dict(order_id=o, payment_sequential=1, payment_type="card", payment_installments=n, payment_value=money(v))
    orders = frame(spark, E.ORDERS, [
        dict(order_id="a", order_purchase_timestamp=ts("2024-12-31 23:00:00")), dict(order_id="a"),
        dict(order_id="a", order_purchase_timestamp=ts("2025-03-01 00:00:00")), dict(order_id="b")])
    payments = frame(spark, E.ORDER_PAYMENTS, [pay("a", 3, "100.00"), pay("a", 2, "-0.03"), pay("a", 0, None), pay("b", 5, "7.01")])
    got = {r["due_month"]: (r["parts"], r["amount"]) for r in operations.installment_receivables(payments, orders).collect()}
    assert got == {"2024-12": (3, Decimal("33.32")), "2025-01": (2, Decimal("33.32")), "2025-02": (1, Decimal("33.33")),
                   None: (1, Decimal("7.01"))}


def test_scorecard_compares_with_the_calendar_month_before(spark):
    order = lambda o, month: dict(order_id=o, order_status="canceled" if o == "c" else "delivered",
                                  order_purchase_timestamp=month and ts(f"2025-{month:02}-10 00:00:00"))
    item = lambda o, n, price: dict(order_id=o, order_item_id=n, seller_id="s", price=money(price))
    review = lambda o, score: dict(order_id=o, review_score=score)
    got = operations.seller_monthly_scorecard(
        frame(spark, E.ORDER_ITEMS, [item("a", 1, 5), item("a", 2, 5), item("b", 1, 3), item("c", 1, 2), item("d", 1, 1), item("x", 1, 9)]),
        frame(spark, E.ORDERS, [order("a", 1), order("b", 2), order("c", 4), order("d", None)]),
        frame(spark, E.ORDER_REVIEWS, [review("a", 1), review("a", 4), review("b", None)]))
    rows = {r["month"]: (r["orders"], r["revenue"], r["revenue_change"], r["canceled_share"], r["avg_review_score"]) for r in got.collect()}
    assert rows == {"2025-01": (1, 10, 10, 0, 2.5), "2025-02": (1, 3, -7, 0, None), "2025-04": (1, 2, 2, 1, None), None: (1, 1, None, 0, None)}


def test_words_count_once_per_review_and_keep_their_accents(spark):
    # The reviews are made up for this test.
    review = lambda i, score, text: dict(review_id=i, order_id="o", review_score=score, review_comment_message=text)
    reviews = [review("1", 1, "RUIM ruim pé"), review("1", 1, "RUIM ruim pé"), review("2", 2, "pé!"), review("3", 5, "pe ❤️"),
               review("4", 3, "ruim"), review("5", 4, "123")]
    got = operations.complaint_words(
        frame(spark, E.ORDER_REVIEWS, reviews), frame(spark, E.ORDER_ITEMS, [dict(order_id="o", product_id="p")] * 2),
        frame(spark, E.PRODUCTS, [dict(product_id="p")]))
    assert {r["word"]: (r["product_category_name"], r["bad_reviews"], r["good_reviews"]) for r in got.collect()} == {
        "ruim": ("unknown", 1, 0), "pé": ("unknown", 2, 0), "pe": ("unknown", 0, 1)}
    assert got.where("word = 'ruim'").first()["weight"] == pytest.approx((2 / 4) / (1 / 3))
