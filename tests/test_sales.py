"""Sales reports, constraint checks and reporting-hierarchy walks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeprep.operators.constraints import column_violations, duplicate_keys, orphan_rows
from lakeprep.operators.hierarchy import subtree_sums, walk_to_root
from lakeprep.plans import sales
from tests.oracle import assert_matches

CASES = [
    ("payments_by_customer", sales.PAYMENTS_BY_CUSTOMER_SQL),
    ("offices_directory", sales.OFFICES_DIRECTORY_SQL),
    ("top_sales_reps", sales.TOP_SALES_REPS_SQL),
    ("product_line_revenue", sales.PRODUCT_LINE_REVENUE_SQL),
    ("unsold_products", sales.UNSOLD_PRODUCTS_SQL),
    ("orders_per_month", sales.ORDERS_PER_MONTH_SQL),
    ("top_products_by_quantity", sales.TOP_PRODUCTS_BY_QUANTITY_SQL),
    ("distinct_order_statuses", sales.DISTINCT_ORDER_STATUSES_SQL),
    ("order_totals", sales.ORDER_TOTALS_SQL),
    ("customer_revenue", sales.CUSTOMER_REVENUE_SQL),
    ("revenue_by_country_month", sales.REVENUE_BY_COUNTRY_MONTH_SQL),
    ("late_shipments", sales.LATE_SHIPMENTS_SQL),
    ("monthly_running_revenue", sales.MONTHLY_RUNNING_REVENUE_SQL),
    ("office_revenue", sales.OFFICE_REVENUE_SQL),
    ("customers_without_orders", sales.CUSTOMERS_WITHOUT_ORDERS_SQL),
    ("reporting_chain", sales.REPORTING_CHAIN_SQL),
    ("rep_team_revenue", sales.REP_TEAM_REVENUE_SQL),
    ("key_violations", sales.KEY_VIOLATIONS_SQL),
    ("column_violations_report", sales.COLUMN_VIOLATIONS_SQL),
    ("orphan_rows_report", sales.ORPHAN_ROWS_SQL),
    ("lookup_account", sales.LOOKUP_ACCOUNT_SQL),
    ("credit_exposure", sales.CREDIT_EXPOSURE_SQL),
]


@pytest.mark.parametrize("name, sql", CASES)
def test_matches_reference_sql(spark, tables, odd_tables, name, sql):
    for folder in (tables, odd_tables):
        assert_matches(getattr(sales, name)(spark, folder), sql, folder)


def test_walk_handles_chains_dangling_parents_and_loops(spark):
    # A made-up hierarchy: 1 <- 2 <- 3, 4 points at a missing 99, 5 <-> 6 loop, 7 -> 5.
    staff = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5), (7, 5)], "id bigint, boss bigint"
    )
    got = {r.id: (r.depth, r.top) for r in walk_to_root(staff, "id", "boss").collect()}
    assert got == {1: (0, 1), 2: (1, 1), 3: (2, 1), 4: (0, 4), 5: (None, None), 6: (None, None), 7: (None, None)}


def test_subtree_sums(spark):
    # A long chain, a missing parent, and a loop of 500 and 501 with 502 and 503 below it.
    staff = [(i, i - 1 if i else None) for i in range(100)] + [(200, 999), (500, 501), (501, 500), (502, 500), (503, 502)]
    nodes = spark.createDataFrame(staff, "id bigint, boss bigint")
    own = nodes.select("id", (F.col("id") + 1).alias("amount"))
    got = {r.id: r.total for r in subtree_sums(nodes, "id", "boss", own, "amount").collect()}
    expected = {i: sum(range(i + 1, 101)) for i in range(100)}
    assert got == expected | {200: 201, 500: 2010, 501: 2010, 502: 1007, 503: 504}


def test_constraint_reports(spark):
    df = spark.createDataFrame(
        [(1, "a", "x" * 51), (1, "b", None), (None, "c", "ok"), (None, "d", "ok"), (2, None, "ok")],
        "k bigint, name string, city string",
    )
    dups = {(r.key_text, r.rows) for r in duplicate_keys(df, ["k"], "t").collect()}
    assert dups == {("1", 2), (None, 2)}
    v = {r.column_name: (r.nulls, r.too_long) for r in column_violations(df, "t", {"city": 50}, {"name": 1}).collect()}
    assert v == {"city": (1, 1), "name": (0, 0)}
    parent = spark.createDataFrame([(1,)], "k bigint")
    o = orphan_rows(df, "k", parent, "k", "t.k").first()
    assert (o.checked, o.orphans) == (3, 1)


def test_load_sales_tables_writes_checks(spark, tables, scratch):
    out = {r.table_name: r.row_count for r in sales.load_sales_tables(spark, tables, out_root=scratch, database="sales_test").collect()}
    assert list(out) == sales.LOAD_ORDER
    for name in sales.LOAD_ORDER:
        assert spark.table(f"sales_test.{name}").count() == out[name]
    assert spark.table("sales_test.orphan_rows").count() == 5
    assert spark.table("sales_test.column_violations").count() == 10


def test_reports_on_rows_worked_by_hand(spark):
    """Reps 1 and 2 tie at 30.00; order 13 has no lines, product d no product row, customer 3 no rep."""
    details = spark.createDataFrame(
        [(10, "a", 2, "10.00"), (10, "b", 1, "10.00"), (11, "a", 3, "10.00"), (12, "b", 50, "1.50"), (12, "d", 1, "9.99")],
        "orderNumber long, productCode string, quantityOrdered int, price string",
    ).withColumn("priceEach", F.col("price").cast("decimal(10,2)"))
    orders = spark.createDataFrame([(10, 1, "2024-01-31"), (11, 2, "2024-02-01"), (12, 3, "2024-02-29"), (13, 1, "2023-12-31")], "orderNumber long, customerNumber long, day string")
    orders = orders.withColumn("orderDate", F.to_date("day"))
    accounts = spark.createDataFrame([(1, 2), (2, 1), (3, None)], "customerNumber long, salesRepEmployeeNumber long")
    employees = spark.createDataFrame([(1, "Ann", "Lee"), (2, "Bo", "Ray")], "employeeNumber long, firstName string, lastName string")
    products = spark.createDataFrame([("a", "Alpha", "x"), ("b", "Beta", "y"), ("c", "Gamma", "y")], "productCode string, productName string, productLine string")

    def rows(df):
        return [tuple(float(v) if c == "revenue" else v for c, v in r.asDict().items()) for r in df.collect()]

    assert rows(sales.best_reps(details, orders, accounts, employees)) == [(1, "Ann Lee", 30.0), (2, "Bo Ray", 30.0)]
    assert rows(sales.line_revenue(details, products)) == [("y", 85.0), ("x", 50.0)]
    assert rows(sales.never_ordered(products, details)) == [("c", "Gamma", "y")]
    assert rows(sales.orders_by_month(orders)) == [(2023, 12, 1), (2024, 1, 1), (2024, 2, 2)]
    assert rows(sales.most_ordered(details, products)) == [("b", "Beta", 51), ("a", "Alpha", 5)]
