"""Shop billing: validation, stock allocation, bills and receipts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeprep.operators.allocation import allocate_stock
from lakeprep.plans import billing
from tests.oracle import assert_matches

PRODUCTS = (
    "productCode string, productName string, productLine string, productScale string, productVendor string, "
    "productDescription string, quantityInStock smallint, buyPrice decimal(10,2), MSRP decimal(10,2)"
)
HEADERS = "order_id bigint, name string, phone string, address string, distance string, accepts_pickup boolean, billed_at timestamp_ntz"
REQUESTS = "order_id bigint, seq bigint, item_code string, qty string, requested_at timestamp_ntz"


def _brute(requests, stock):
    left = dict(stock)
    out = {}
    for key, item, q in sorted(requests, key=lambda r: r[0]):
        r = left[item]
        if r <= 0:
            out[key] = ("out_of_stock", r)
        elif q > r:
            out[key] = ("too_few", r)
        else:
            left[item] = r - q
            out[key] = ("granted", r - q)
    return out


def _allocate(spark, requests, stock, batch=10_000):
    req = spark.createDataFrame([(k, item, q) for k, item, q in requests], "k bigint, item string, qty int")
    st_ = spark.createDataFrame(list(stock.items()), "item string, stock int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        out = allocate_stock(req, st_, "item", "qty", ["k"], ["k"], partitions=5).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    return {r.k: (r.status, r.stock_left) for r in out}


def test_refused_requests_use_no_stock(spark):
    got = _allocate(spark, [(1, "a", 6), (2, "a", 7), (3, "a", 3), (4, "a", 1), (5, "a", 1)], {"a": 10})
    assert got == {
        1: ("granted", 4), 2: ("too_few", 4), 3: ("granted", 1), 4: ("granted", 0), 5: ("out_of_stock", 0)
    }


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    reqs=st.lists(st.tuples(st.sampled_from("abcd"), st.integers(1, 12)), max_size=60),
    stock=st.fixed_dictionaries({c: st.integers(0, 30) for c in "abcd"}),
    batch=st.sampled_from([1, 2, 5, 1000]),
)
def test_allocation_equals_sequential_rule(spark, reqs, stock, batch):
    requests = [(i, item, q) for i, (item, q) in enumerate(reqs)]
    got = _allocate(spark, requests, stock, batch)
    assert got == _brute(requests, stock)
    granted = {}
    for k, item, q in requests:
        if got[k][0] == "granted":
            granted[item] = granted.get(item, 0) + q
    assert all(granted.get(c, 0) <= stock[c] for c in stock)


def _shop(spark):
    # Items and orders made up for the test.
    items = [("K7", "Kettle", 35, 8), ("L2", "Lamp", 22, 6), ("M4", "Mug", 7, 40), ("S9", "Shelf", 150, 3)]
    products = spark.createDataFrame(
        [(c, n, "L", "1:1", "V", "d", s, Decimal(p), Decimal(p)) for c, n, p, s in items], PRODUCTS
    )
    when = dt.datetime(2024, 3, 8, 9, 5, 7)
    headers = spark.createDataFrame(
        [
            (1, " Ines Roth ", "555 01", " Mill Lane 4 ", "12.5", None, when),
            (2, "Ove", "none", "Pier 9", " 16 ", False, when + dt.timedelta(hours=1, minutes=2, seconds=3)),
            (3, "Far", "1", "x", "31", True, when),
            (4, "Gone", "1", "x", "31", False, when),
            (5, "   ", "1", "x", "5", None, when),
            (6, "Bad", "1", "x", "NaN", None, when),
            (7, "Line end", "1", "x", "3\n", None, when),
        ],
        HEADERS,
    )
    requests = spark.createDataFrame(
        [
            (1, 1, "K7", "2", when), (1, 8, " M4", " 3", when), (2, 1, "L2", "1 ", when),
            (3, 1, "S9", "1", when), (4, 1, "M4", "1", when), (5, 1, "K7", "1", when),
            (1, 2, "k7", "1", when), (1, 3, "", "1", when), (1, 4, "L2", "two", when),
            (1, 5, "L2", "0", when), (1, 6, "L2", "", when), (1, 7, "L2", "99999999999", when), (1, 9, "L2", "7\n", when),
        ],
        REQUESTS,
    )
    return products, headers, requests


def test_bills_and_receipts(spark):
    products, headers, requests = _shop(spark)
    checked_r = billing.validate_requests(requests, products, keep=("requested_at",))
    reasons = {(r.order_id, r.seq): r.reason for r in checked_r.collect()}
    assert reasons[(1, 2)] == "unknown_item" and reasons[(1, 3)] == "blank_item"
    assert reasons[(1, 4)] == "bad_qty" and reasons[(1, 5)] == "qty_below_1"
    assert reasons[(1, 6)] == "blank_qty" and reasons[(1, 7)] == reasons[(1, 9)] == "bad_qty" and reasons[(2, 1)] is None
    checked_h = billing.validate_headers(headers)
    hr = {r.order_id: r.reason for r in checked_h.collect()}
    assert hr[5] == "blank_name" and hr[6] == hr[7] == "bad_distance" and hr[2] is None
    alloc = billing.allocation(checked_r, checked_h, products)
    lines = billing.cart_lines_of(alloc, products)
    bills = {r.order_id: r for r in billing.bills_of(lines, checked_h, checked_r).collect()}
    assert bills[1].total_payable == Decimal("141.00") and bills[1].delivery_charge == 50
    assert bills[2].total_payable == Decimal("122.00") and bills[2].delivery_charge == 100
    assert bills[3].outcome == "pickup" and bills[3].delivery_charge == 0
    assert bills[4].outcome == "cancelled" and bills[4].total_payable is None
    assert 5 not in bills and 6 not in bills
    receipts = {r.order_id: r for r in billing.receipts_of(billing.bills_of(lines, checked_h, checked_r), lines, checked_h).collect()}
    assert receipts[1].receipt_name == "receipt_20240308_090507.txt"
    assert receipts[1].receipt == (
        "Final Bill\nCustomer: Ines Roth\nPhone: 555 01\nAddress: Mill Lane 4\nDate: 2024-03-08 09:05:07\n\nItems:\n"
        "Kettle x2 @ Rs 35.00 = Rs 70.00\nMug x3 @ Rs 7.00 = Rs 21.00\nItems total: Rs 91.00\nDelivery charge: Rs 50\n"
        "TOTAL PAYABLE: Rs 141.00\n"
    )
    assert receipts[2].receipt_name == "receipt_20240308_100710.txt"
    assert "Lamp x1 @ Rs 22.00 = Rs 22.00\n" in receipts[2].receipt
    assert 4 not in receipts


def test_delivery_tiers(spark):
    df = spark.createDataFrame([(0.0,), (15.0,), (15.01,), (30.0,), (30.01,)], "d double")
    assert [r[0] for r in df.select(billing.delivery_charge(F.col("d"))).collect()] == [50, 50, 100, 100, None]


@pytest.mark.parametrize(
    "name, sql",
    [
        ("validate_cart_requests", billing.VALIDATE_CART_REQUESTS_SQL),
        ("validate_delivery_customers", billing.VALIDATE_DELIVERY_CUSTOMERS_SQL),
        ("delivery_charges", billing.DELIVERY_CHARGE_SQL),
        ("allocate_stock_job", billing.ALLOCATE_STOCK_SQL),
        ("cart_lines", billing.CART_LINES_SQL),
        ("bill_orders", billing.BILL_ORDERS_SQL),
        ("render_receipts", billing.RENDER_RECEIPTS_SQL),
        ("item_demand_vs_stock", billing.ITEM_DEMAND_VS_STOCK_SQL),
    ],
)
def test_matches_reference_sql(spark, tables, name, sql):
    assert_matches(getattr(billing, name)(spark, tables), sql, tables)


def test_billing_run_writes_every_output(spark, tables, scratch):
    bills = billing.billing_run(spark, tables, out_root=scratch, database="billing_test")
    assert_matches(bills, billing.BILL_ORDERS_SQL, tables)
    for t in ("rejected_requests", "rejected_headers", "allocation", "cart_lines", "receipts", "stock_left"):
        assert spark.table(f"billing_test.{t}").count() > 0
    again = billing.billing_run(spark, tables, out_root=scratch, database="billing_test")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, bills.collect()), key=repr)


def test_hot_product_matches_sequential_rule(spark):
    # Made-up demand: one product gets most requests, with sizes that keep
    # refusing and granting long after the opening run of grants.
    import random

    rng = random.Random(7)
    requests = []
    for i in range(3000):
        item = "hot" if rng.random() < 0.7 else rng.choice("abc")
        requests.append((i, item, rng.choice([1, 1, 2, 3, 5, 8, 13, 40])))
    stock = {"hot": 300, "a": 50, "b": 0, "c": 5}
    assert _allocate(spark, requests, stock, batch=64) == _brute(requests, stock)


def test_large_stock_spreads_over_chunks(spark):
    # Made-up demand: the opening run of grants alone crosses several chunks.
    import random

    rng = random.Random(11)
    requests = [(i, "hot", rng.choice([1, 2, 3, 700])) for i in range(4000)]
    stock = {"hot": 150_000}
    assert _allocate(spark, requests, stock, batch=64) == _brute(requests, stock)


def test_validation_jobs_quarantine_rejects(spark, tables, scratch):
    checked = billing.validate_cart_requests(spark, tables, out_root=scratch, database="reject_test")
    assert spark.table("reject_test.rejected_requests").count() == checked.filter("reason IS NOT NULL").count() > 0
    heads = billing.validate_delivery_customers(spark, tables, out_root=scratch, database="reject_test")
    assert spark.table("reject_test.rejected_headers").count() == heads.filter("reason IS NOT NULL").count() > 0
