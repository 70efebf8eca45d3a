"""Order cleaning and revenue reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeprep.operators.columns import normalize_names
from lakeprep.plans import orders
from tests.oracle import assert_matches

RAW = "`Order ID` string, `Order Date` string, ` Order Customer ID ` string, `Order Status` string, Sum string"

# Edge rows made up for the test: versions, bad ids, dates, statuses and amounts.
EDGE_ROWS = [
    ("1", "01-04-2024", "10", "pending", "100"),
    ("1", "03-05-2024", "10", " closed ", "120"),
    ("2", "02-04-2024", None, "COMPLETE", "0"),
    ("3", "05-04-2024", "11", "CANCELED", "50"),
    ("3", "06-04-2024", "11", "COMPLETE", "-5"),
    ("4", "31-02-2024", "12", "COMPLETE", "10"),
    ("x", "07-04-2024", "12", "COMPLETE", "10"),
    ("5", "07-04-2024", "12", "ON_HOLD", "10"),
    ("6", "07-04-2024", "12", "COMPLETE", None),
    ("7", "07-04-2024", "12", "COMPLETE", "NaN"),
    ("8", "2024-04-07", "12", "COMPLETE", "10"),
    ("9", "07-04-2024", "12", "COMPLETE\t", "10"),
    ("10", "07-04-2024", "12", "COMPLETE", "1,250.00"),
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(EDGE_ROWS, RAW)


def test_normalize_names_and_collisions(spark):
    df = spark.createDataFrame([("a", "b")], "` Order  Date ` string, `x` string")
    assert normalize_names(df).columns == ["order__date", "x"]
    clash = spark.createDataFrame([("a", "b")], "`A b` string, `a_b` string")
    with pytest.raises(ValueError):
        normalize_names(clash)


def test_clean_orders_edge_rows(raw):
    got = {r.order_id: r for r in orders.clean_orders(raw).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].order_status == "CLOSED" and got[1].sum == 120.0 and got[1].order_date == dt.date(2024, 5, 3)
    assert got[2].order_customer_id is None and got[2].sum == 0.0
    assert got[3].order_status == "CANCELED"
    assert (got[1].order_year, got[1].order_month) == (2024, 5)


def test_monthly_summary_and_top_month(raw):
    monthly = orders.monthly_summary(orders.clean_orders(raw))
    rows = [tuple(r) for r in monthly.collect()]
    assert rows == [(2024, 4, 50.0, 25.0, 2), (2024, 5, 120.0, 120.0, 1)]
    top = orders.best_month(monthly).collect()
    assert [(r.order_year, r.order_month) for r in top] == [(2024, 5)]


def test_top_month_ties_go_to_earliest(spark):
    monthly = spark.createDataFrame(
        [(2024, 5, 10.0, 10.0, 1), (2024, 3, 10.0, 5.0, 2), (2023, 1, 1.0, 1.0, 1)],
        "order_year int, order_month int, total_revenue double, avg_order_value double, total_orders bigint",
    )
    assert [(r.order_year, r.order_month) for r in orders.best_month(monthly).collect()] == [(2024, 3)]


def test_quarantine_reasons_partition_the_input(raw):
    q = {(r.order_id, r.order_date): r.reason for r in orders.quarantine(raw).collect()}
    assert q[("3", "06-04-2024")] == "negative_sum"
    assert q[("4", "31-02-2024")] == "bad_order_date"
    assert q[("x", "07-04-2024")] == "bad_order_id"
    assert q[("5", "07-04-2024")] == "bad_status"
    assert q[("6", "07-04-2024")] == "bad_sum"
    assert q[("7", "07-04-2024")] == "nan_sum"
    assert q[("8", "2024-04-07")] == "bad_order_date"
    assert q[("9", "07-04-2024")] == "bad_status"
    assert q[("10", "07-04-2024")] == "bad_sum"
    counts = orders.cleaning_counts(raw).first()
    assert (counts.raw_rows, counts.valid_rows, counts.clean_rows) == (13, 4, 3)
    assert counts.raw_rows - counts.valid_rows == len(q)


def test_parse_keeps_every_row_and_nan(raw):
    parsed = orders.parse_orders(normalize_names(raw)).collect()
    assert len(parsed) == len(EDGE_ROWS)
    nan_row = [r for r in parsed if r.order_id == 7][0]
    assert nan_row.sum != nan_row.sum


def test_iso_dates(spark):
    df = spark.createDataFrame(
        [("2024-01-05",), ("2024-01-05 10:11:12",), ("05-01-2024",), ("",), (None,), ("2024-02-30",), ("2024",)],
        "order_date string",
    )
    from lakeprep.functions import parse_iso_date

    got = [r[0] for r in df.select(parse_iso_date("order_date")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None]


def test_approximations_hold_their_bounds(spark, tables):
    clean = orders.clean_orders_from(spark, tables)
    exact = {
        (r.order_year, r.order_month): r.n
        for r in clean.groupBy("order_year", "order_month")
        .agg(F.count_distinct("order_customer_id").alias("n"))
        .collect()
    }
    for r in orders.customers_per_month_estimate(clean).collect():
        assert abs(r.customers - exact[(r.order_year, r.order_month)]) <= 0.02 * exact[(r.order_year, r.order_month)]

    values = {}
    for r in clean.select("order_year", "order_month", "sum").collect():
        values.setdefault((r.order_year, r.order_month), []).append(r.sum)
    for r in orders.order_value_quantiles(clean).collect():
        vs = sorted(values[(r.order_year, r.order_month)])
        n = len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)

    known = clean.filter(F.col("order_customer_id").isNotNull())
    n = known.count()
    counts = {r[0]: r[1] for r in known.groupBy("order_customer_id").count().collect()}
    heavy = {r.order_customer_id: r.orders for r in orders.heavy_customers(clean).collect()}
    for cust, c in counts.items():
        if c > 0.01 * n:
            assert cust in heavy
        if c <= 0.005 * n:
            assert cust not in heavy
    for cust, c in heavy.items():
        assert abs(c - counts[cust]) <= 0.001 * n


@pytest.mark.parametrize(
    "name, sql",
    [
        ("clean_raw_orders", orders.CLEAN_ORDERS_SQL),
        ("monthly_revenue", orders.MONTHLY_REVENUE_SQL),
        ("top_revenue_month", orders.TOP_REVENUE_MONTH_SQL),
        ("quarantine_raw_orders", orders.QUARANTINE_SQL),
        ("cleaning_row_counts", orders.CLEANING_ROW_COUNTS_SQL),
        ("duplicate_raw_order_ids", orders.DUPLICATE_RAW_ORDER_IDS_SQL),
        ("customer_order_summary", orders.CUSTOMER_ORDER_SUMMARY_SQL),
        ("order_status_mix", orders.ORDER_STATUS_MIX_SQL),
        ("new_customers_per_month", orders.NEW_CUSTOMERS_PER_MONTH_SQL),
        ("parse_order_fields", orders.PARSE_ORDER_FIELDS_SQL),
        ("parse_iso_order_dates", orders.PARSE_ISO_ORDER_DATES_SQL),
        ("normalize_order_headers", orders.NORMALIZE_ORDER_HEADERS_SQL),
    ],
)
def test_matches_reference_sql(spark, tables, odd_tables, name, sql):
    for folder in (tables, odd_tables):
        assert_matches(getattr(orders, name)(spark, folder), sql, folder)


def test_report_job_reruns_to_the_same_outputs(spark, tables, scratch):
    first = orders.order_revenue_report(spark, tables, out_root=scratch, database="orders_test")
    rows1 = sorted(map(tuple, first.collect()))
    clean1 = spark.table("orders_test.clean_orders").count()
    second = orders.order_revenue_report(spark, tables, out_root=scratch, database="orders_test")
    assert sorted(map(tuple, second.collect())) == rows1
    assert spark.table("orders_test.clean_orders").count() == clean1
    assert sum(1 for r in rows1 if r[-1]) == 1
    report = spark.table("orders_test.monthly_revenue_report").collect()
    assert len(report) == len(rows1)


def test_jobs_write_their_outputs(spark, tables, scratch):
    clean = orders.clean_raw_orders(spark, tables, out_root=scratch, database="clean_test")
    counts = spark.table("clean_test.cleaning_row_counts").first()
    assert counts.clean_rows == clean.count() and counts.raw_rows >= counts.valid_rows >= counts.clean_rows
    monthly = orders.monthly_revenue(spark, tables, out_root=scratch, database="clean_test")
    report = spark.table("clean_test.monthly_revenue_report")
    assert report.count() == monthly.count() and "total_revenue" in report.columns
    quarantined = orders.quarantine_raw_orders(spark, tables, out_root=scratch, database="clean_test")
    assert spark.table("clean_test.quarantined_orders").count() == quarantined.count() == counts.raw_rows - counts.valid_rows


def test_observed_counts_equal_direct_counts(spark, raw):
    clean, seen, kept = orders.observed_cleaning(raw)
    clean.write.format("noop").mode("overwrite").save()
    assert tuple(orders.counts_frame(spark, seen, kept).first()) == tuple(orders.cleaning_counts(raw).first())


def test_totals_keep_amounts_of_any_size(spark):
    rows = [("1", "05-01-2024", "7", "CLOSED", "1" + "0" * 23), ("2", "05-01-2024", "7", "CLOSED", "2.50"), ("3", "06-02-2024", "8", "CLOSED", "9" * 400), ("4", "06-02-2024", "8", "CLOSED", "5")]
    clean = orders.clean_orders(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in orders.RAW_COLUMNS)))
    for report in (orders.monthly_summary(clean).orderBy("order_month"), orders.customer_summary(clean).orderBy("order_customer_id"), orders.status_mix(clean).orderBy("order_month")):
        column = "total_revenue" if "total_revenue" in report.columns else "revenue"
        assert [r[column] for r in report.collect()] == [1e23, float("inf")]


def test_texts_that_end_in_a_new_line_are_not_numbers_or_dates(spark):
    from lakeprep.functions import scalars

    texts = spark.createDataFrame([("12\n", "3.5\n", "2024-01-05\n"), ("12", "3.5", "2024-01-05 25:99"), ("12", "3.5", "2024-01-05 23:59")], "a string, b string, c string")
    got = texts.select(scalars.digits_to_long("a"), scalars.parse_decimal_text("b"), scalars.parse_iso_date("c").cast("string")).collect()
    assert list(map(tuple, got)) == [(None, None, None), (12, 3.5, None), (12, 3.5, "2024-01-05")]
