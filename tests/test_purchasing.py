"""Demand forecasts against reference SQL and a plain loop over months."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from lakeprep.plans import purchasing
from tests.oracle import assert_matches

DETAILS, ORDERS = "orderNumber bigint, productCode string, quantityOrdered int", "orderNumber bigint, orderDate date"


def test_matches_reference_sql(spark, tables, odd_tables, scratch):
    for i, folder in enumerate((tables, odd_tables)):
        plan = purchasing.plan_purchasing(spark, folder, f"{scratch}/{i}", f"purchasing_{i}")
        assert_matches(plan, purchasing.PLAN_PURCHASING_SQL, folder)
        assert_matches(spark.table(f"purchasing_{i}.purchase_list"), f"SELECT * FROM ({purchasing.PLAN_PURCHASING_SQL}) WHERE buy_quantity > 0", folder)


def test_forecasts_equal_a_plain_loop(spark):
    """Product a has most lines, b sells in one month, c never, and no order falls in March."""
    rng = random.Random(3)
    orders = [(i, dt.date(2023, 11, 1) + dt.timedelta(days=rng.randrange(240))) for i in range(200)]
    orders = [(i, day) for i, day in orders if (day.year, day.month) != (2024, 3)]
    lines = [(i, "a", rng.randint(1, 9)) for i, _ in orders for _ in range(2)] + [(orders[0][0], "b", 7), (9_999, "c", 5)]
    place = {i: day.year * 12 + day.month - 1 for i, day in orders}
    sold = Counter()
    for order, product, quantity in lines:
        sold[product, place.get(order)] += quantity
    first, last = min(place.values()), max(place.values())
    expected = {}
    for product in "abc":
        fits = []
        for weight in range(1, 10):
            forecast, error = sold[product, first], 0
            for month in range(first + 1, last + 1):
                miss = sold[product, month] - forecast
                error, forecast = error + miss**2, forecast + weight / 10 * miss
            fits.append((error, forecast))
        least = min(error for error, _ in fits)
        expected[product] = next(forecast for error, forecast in fits if error <= least * (1 + 1e-9))
    products = spark.createDataFrame([("a",), ("b",), ("c",)], "productCode string")
    rows = purchasing.forecast_demand(products, spark.createDataFrame(orders, ORDERS), spark.createDataFrame(lines, DETAILS)).collect()
    assert {r["productCode"]: r["forecast"] for r in rows} == pytest.approx(expected)
    assert {r["next_month"] for r in rows} == {dt.date((last + 1) // 12, (last + 1) % 12 + 1, 1)}


def test_no_orders(spark):
    products = spark.createDataFrame([("a",)], "productCode string")
    assert purchasing.forecast_demand(products, spark.createDataFrame([], ORDERS), spark.createDataFrame([], DETAILS)).count() == 0
