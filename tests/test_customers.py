"""Settled payments, shared baskets and customer scores on rows with known results."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

import pytest

from lakeprep.operators.ranges import carry_forward, count_smaller, running_total
from lakeprep.plans import customers, receivables
from tests.oracle import assert_matches

DETAILS = "orderNumber bigint, productCode string, quantityOrdered int, priceEach decimal(10,2), orderLineNumber smallint"
ORDERS = "orderNumber bigint, orderDate date, customerNumber bigint"
DAY = dt.date(2024, 1, 1)


@pytest.mark.parametrize("name, sql", [
    ("products_bought_together", customers.PRODUCTS_BOUGHT_TOGETHER_SQL), ("customer_value_scores", customers.CUSTOMER_VALUE_SCORES_SQL),
    ("customer_retention", customers.CUSTOMER_RETENTION_SQL),
])
def test_matches_reference_sql(spark, tables, odd_tables, name, sql):
    for folder in (tables, odd_tables):
        assert_matches(getattr(customers, name)(spark, folder), sql, folder)


def test_settle_payments_writes_both_tables(spark, tables, odd_tables, scratch):
    for i, folder in enumerate((tables, odd_tables)):
        assert_matches(receivables.settle_payments(spark, folder, f"{scratch}/{i}", f"receivables_{i}"), receivables.SETTLE_PAYMENTS_SQL, folder)
        assert_matches(spark.table(f"receivables_{i}.customer_credit"), receivables.CUSTOMER_CREDIT_SQL, folder)


def test_settling_one_order_after_the_other(spark, many_ranges):
    """Customer 1 has most orders, several on one day; 2 paid too much, 3 nothing, 4 never ordered, 5 got money back."""
    rng = random.Random(1)
    orders = [(i, DAY + dt.timedelta(days=rng.randrange(40)), 1 if i < 400 else rng.choice([2, 3, 5])) for i in range(450)]
    lines = [(number, f"p{p}", rng.randint(1, 5), Decimal(rng.randint(1, 99_999)) / 100, p) for number, *_ in orders if number % 11 for p in range(rng.randint(1, 3))]
    lines += [(11, "free", 1, Decimal(0), 1), (999, "lost", 1, Decimal(5), 1)]
    received = {1: Decimal("123456.78"), 2: Decimal("9999999.99"), 4: Decimal("0.01"), 5: Decimal("-3.00")}
    worth = defaultdict(Decimal)
    for number, _, quantity, price, _ in lines:
        worth[number] += quantity * price
    expected, left = {}, dict(received)
    for number, day, customer in sorted(orders, key=lambda o: (o[1], o[0])):
        if worth[number] > 0:
            paid = max(min(left.get(customer, Decimal(0)), worth[number]), Decimal(0))
            left[customer] = left.get(customer, Decimal(0)) - paid
            expected[number] = (customer, day, worth[number], paid, worth[number] - paid)
    values = receivables.order_values(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(lines, DETAILS))
    money = spark.createDataFrame(list(received.items()), "customerNumber bigint, received decimal(20,2)")
    assert {row[0]: tuple(row)[1:] for row in receivables.settle(values, money).collect()} == expected
    assert dict(map(tuple, receivables.money_left_over(values, money).collect())) == {c: amount for c, amount in left.items() if amount > 0}


def test_products_of_large_baskets(spark, monkeypatch):
    monkeypatch.setattr(customers, "BASKET_PART", 3)
    rng = random.Random(2)
    codes = ["a", "B", "b", "é", "Z9", "z", "10", "9", "", "ａ", "🙂"]
    baskets = {i: set(rng.sample(codes, rng.choice([1, 2, 3, len(codes)]))) for i in range(40)} | {99: {"alone"}}
    lines = [(number, code, 1, Decimal(1), 1) for number, basket in baskets.items() for code in basket for _ in range(rng.randint(1, 2))]
    together = Counter(pair for basket in baskets.values() for pair in permutations(basket, 2))
    having = Counter(code for basket in baskets.values() for code in basket)
    expected = set()
    for code in having:
        partners = sorted((-n, other) for (one, other), n in together.items() if one == code)[:5]
        expected |= {(code, other, place, -n, -n / having[code]) for place, (n, other) in enumerate(partners, 1)}
    got = customers.bought_together(spark.createDataFrame(lines, DETAILS)).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_equal_customers_score_alike(spark, many_ranges):
    orders = [(i, DAY + dt.timedelta(days=i % 3), i % 7) for i in range(30)]
    lines = [(i, "p", 1, Decimal(10), 1) for i in range(30) if i % 7 != 6]
    got = customers.value_scores(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(lines, DETAILS)).collect()
    assert len(got) == 6
    for value, score in (("last_order", "recency_score"), ("orders", "frequency_score"), ("revenue", "revenue_score")):
        assert all(row[score] == 1 + 5 * sum(other[value] < row[value] for other in got) // 6 for row in got)
    assert customers.value_scores(spark.createDataFrame([], ORDERS), spark.createDataFrame([], DETAILS)).count() == 0


def test_retention_counts_customers_once_a_month(spark):
    orders = [(1, "2024-01-31"), (1, "2024-01-01"), (1, "2024-03-01"), (2, "2024-01-15"), (3, "2024-03-31"), (None, "2023-12-01"), (1, "2025-01-02")]
    clean = spark.createDataFrame([(c, dt.date.fromisoformat(day)) for c, day in orders], "order_customer_id bigint, order_date date")
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert sorted(map(tuple, customers.retention(clean).collect())) == [(january, 0, 2, 2, 1.0), (january, 2, 2, 1, 0.5), (january, 12, 2, 1, 0.5), (march, 0, 1, 1, 1.0)]


def test_running_operators_across_ranges(spark, many_ranges):
    """One entity holds most rows; one has no key."""
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 1, 1, 2, None]), i, rng.choice([None, rng.randint(0, 9)])) for i in range(300)]
    df = spark.createDataFrame(rows, "k bigint, i bigint, v bigint")
    totals = {row["i"]: row["t"] for row in running_total(df, ["k"], ["i"], "v", "t").collect()}
    carried = {row["i"]: row["v"] for row in carry_forward(df, ["k"], ["i"], "v").collect()}
    for key, i, value in rows:
        earlier = [v for k, j, v in rows if k == key and j < i and v is not None]
        assert totals[i] == sum(earlier)
        assert carried[i] == (value if value is not None else earlier[-1] if earlier else None)
    known = df.filter("v is not null")
    values = [row["v"] for row in known.collect()]
    assert all(row["n"] == sum(v < row["v"] for v in values) for row in count_smaller(known, "v", "n").collect())
