"""Order export cleaning and revenue reporting.

The raw export arrives as text: ids padded with spaces or not numeric, dates in
several forms, statuses in any case, amounts with junk.  Cleaning parses every
field without failing, keeps rows that pass the validity rules, and keeps one
row per order id: the latest valid version.  Validity is judged before versions
are chosen, so an older valid row beats a newer invalid one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions import (
    clean_code,
    digits_to_long,
    parse_date,
    parse_decimal_text,
    parse_iso_date,
    with_year_month,
)
from lakeprep.operators.columns import normalize_names
from lakeprep.operators.relational import top_k
from lakeprep.operators.sketches import frequent_items
from lakeprep.operators.windows import latest_per_key
from lakeprep.session import load, new_run_id, prepare, shared_dir
from lakeprep.sources.catalog import ensure_database, publish
from lakeprep.sources.files import EXACT_CSV, all_text_schema, read_csv, write_csv

# The six order statuses that count as valid, in upper case.
VALID_STATUSES = ("CLOSED", "COMPLETE", "PENDING", "PENDING_PAYMENT", "CANCELED", "PROCESSING")

RAW_COLUMNS = ["order_id", "order_date", "order_customer_id", "order_status", "sum"]

# Money is summed as exact decimals and turned back into double, so totals do
# not depend on the order in which partitions are combined.
EXACT_MONEY = "decimal(30,8)"

# Rejection reasons, in the order the checks are applied.
REASONS = ("bad_order_id", "bad_order_date", "bad_sum", "nan_sum", "negative_sum", "bad_status")


def read_raw_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw export with normalized header names and every column as text."""
    raw = normalize_names(load(spark, base_dir, "raw_orders"))
    return raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])


def parsed_fields() -> dict[str, Column]:
    """Typed versions of the five raw text fields (NULL where they do not parse)."""
    return {
        "order_id": digits_to_long("order_id"),
        "order_date": parse_date("order_date", "dd-MM-yyyy"),
        "order_customer_id": digits_to_long("order_customer_id"),
        "order_status": clean_code("order_status"),
        "sum": parse_decimal_text("sum"),
    }


def parse_orders(raw: DataFrame) -> DataFrame:
    """Type every raw row without dropping any."""
    return raw.select(*[e.alias(n) for n, e in parsed_fields().items()])


def rejection_reason(p: dict[str, Column]) -> Column:
    """First failing validity check of parsed fields ``p``; NULL for a valid row."""
    return (
        F.when(p["order_id"].isNull(), "bad_order_id")
        .when(p["order_date"].isNull(), "bad_order_date")
        .when(p["sum"].isNull(), "bad_sum")
        .when(F.isnan(p["sum"]), "nan_sum")
        .when(p["sum"] < 0, "negative_sum")
        .when(~p["order_status"].isin(*VALID_STATUSES) | p["order_status"].isNull(), "bad_status")
    )


def valid_orders(raw: DataFrame) -> DataFrame:
    """Parsed rows that pass every check (all versions of an order)."""
    parsed = parse_orders(raw)
    cols = {c: F.col(c) for c in parsed.columns}
    return parsed.filter(rejection_reason(cols).isNull())


def latest_version_order() -> list[Column]:
    """Which valid version of an order wins: latest date, then largest amount,
    then smallest status, then smallest customer id with NULL first."""
    return [
        F.col("order_date").desc(),
        F.col("sum").desc(),
        F.col("order_status").asc(),
        F.col("order_customer_id").asc_nulls_first(),
    ]


def clean_orders(raw: DataFrame) -> DataFrame:
    """One typed, valid row per order id with ``order_year`` and ``order_month``."""
    latest = latest_per_key(valid_orders(normalize_names(raw)), ["order_id"], latest_version_order())
    return with_year_month(latest, "order_date", "order")


def observed_cleaning(raw: DataFrame) -> tuple[DataFrame, Observation, Observation]:
    """Clean orders plus two observations filled while they are written: raw and
    valid row counts (seen before the version choice) and clean row count.
    Counting rides along with the one pass that writes the table."""
    raw = normalize_names(raw)
    p = parsed_fields()
    typed = raw.select(*[e.alias(n) for n, e in p.items()])
    valid = rejection_reason({c: F.col(c) for c in typed.columns}).isNull()
    seen = Observation("cleaning_input")
    typed = typed.observe(seen, F.count(F.lit(1)).alias("raw_rows"), F.count_if(valid).alias("valid_rows"))
    latest = latest_per_key(typed.filter(valid), ["order_id"], latest_version_order())
    kept = Observation("cleaning_output")
    clean = with_year_month(latest, "order_date", "order").observe(kept, F.count(F.lit(1)).alias("clean_rows"))
    return clean, seen, kept


def counts_frame(spark: SparkSession, seen: Observation, kept: Observation) -> DataFrame:
    """The observed cleaning counts as a one-row DataFrame."""
    row = (int(seen.get["raw_rows"]), int(seen.get["valid_rows"]), int(kept.get["clean_rows"]))
    return spark.createDataFrame([row], "raw_rows bigint, valid_rows bigint, clean_rows bigint")


def exact_sum(amount: Column) -> Column:
    """Sum without rounding errors; amounts too large for the exact type are added as they are."""
    exact = amount.try_cast(EXACT_MONEY)
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(F.when(exact.isNull(), amount)), F.lit(0.0))


def monthly_summary(clean: DataFrame) -> DataFrame:
    """Revenue total, average order value and order count per year and month."""
    agg = clean.groupBy("order_year", "order_month").agg(
        exact_sum(F.col("sum")).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    return agg.select(
        "order_year",
        "order_month",
        "total_revenue",
        (F.col("total_revenue") / F.col("total_orders")).alias("avg_order_value"),
        "total_orders",
    ).orderBy("order_year", "order_month")


def best_month(monthly: DataFrame) -> DataFrame:
    """The month with the most revenue; ties go to the earliest month."""
    return top_k(monthly, [F.col("total_revenue").desc(), F.col("order_year"), F.col("order_month")], 1)


def quarantine(raw: DataFrame) -> DataFrame:
    """Every invalid raw row, values unchanged, with its first failing check."""
    raw = normalize_names(raw)
    reason = rejection_reason(parsed_fields())
    return raw.select(*RAW_COLUMNS, reason.alias("reason")).filter(F.col("reason").isNotNull())


def cleaning_counts(raw: DataFrame) -> DataFrame:
    """Raw rows, valid rows and distinct valid order ids, in one pass."""
    raw = normalize_names(raw)
    p = parsed_fields()
    valid = rejection_reason(p).isNull()
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_distinct(F.when(valid, p["order_id"])).alias("clean_rows"),
    )


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Order ids (text trimmed of spaces, empty as NULL) on two or more raw rows,
    plus the NULL id if it occurs, with row and distinct-version counts."""
    raw = normalize_names(raw)
    key = F.trim("order_id")
    keyed = raw.withColumn("__key", F.when(key != "", key))
    versions = keyed.groupBy("__key", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy("__key").agg(
        F.sum("n").alias("raw_rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.filter((F.col("raw_rows") >= 2) | F.col("__key").isNull()).select(
        F.col("__key").alias("order_id"), "raw_rows", "versions"
    )


def customer_summary(clean: DataFrame) -> DataFrame:
    """Per customer (NULL ids form one group): orders, revenue, first and last date."""
    return clean.groupBy("order_customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum(F.col("sum")).alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def first_orders_by_month(clean: DataFrame) -> DataFrame:
    """Customers (non-NULL ids) whose first clean order falls in each month."""
    known = clean.filter(F.col("order_customer_id").isNotNull())
    first = known.groupBy("order_customer_id").agg(F.min("order_date").alias("first_order_date"))
    return first.groupBy(
        F.year("first_order_date").cast("int").alias("order_year"),
        F.month("first_order_date").cast("int").alias("order_month"),
    ).agg(F.count(F.lit(1)).alias("new_customers"))


def status_mix(clean: DataFrame) -> DataFrame:
    """Clean orders and revenue per year, month and status."""
    return clean.groupBy("order_year", "order_month", "order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum(F.col("sum")).alias("revenue"),
    )


# ---------------------------------------------------------------- approximate


def customers_per_month_estimate(clean: DataFrame, lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL customers per month.

    Each task builds one mergeable sketch per month (2^``lg_k`` buckets, at most
    32 KiB); relative standard error is about 1.04 / 2^(lg_k/2), 0.4% at 16, so
    the 2% bound holds with a wide margin, and small counts are exact."""
    sketch = F.hll_sketch_agg(F.col("order_customer_id"), lg_k)
    return clean.groupBy("order_year", "order_month").agg(
        F.hll_sketch_estimate(sketch).alias("customers")
    )


def order_value_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style quantile summaries per month: median, 90th and 99th
    percentile order value, each an actual value within 1/accuracy of its rank."""
    q = F.percentile_approx("sum", [0.5, 0.9, 0.99], accuracy)
    return clean.groupBy("order_year", "order_month").agg(q.alias("__q")).select(
        "order_year",
        "order_month",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )


def heavy_customers(clean: DataFrame, share: float = 0.0075, error: float = 0.001) -> DataFrame:
    """Customers holding more than ``share`` of clean orders with a customer id, with
    counts that err by at most ``error`` of these orders.

    The default share sits between the 0.5% a customer must exceed to be worth
    listing and the 1% above which it must be listed.
    """
    return frequent_items(clean.filter("order_customer_id is not null"), "order_customer_id", share, error, "orders")


# ---------------------------------------------------------------- jobs over a table folder


def normalize_order_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw export with standardized column names; values and rows unchanged."""
    return normalize_names(load(prepare(spark), base_dir, "raw_orders"))


def parse_order_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row typed, none dropped."""
    return parse_orders(read_raw_orders(prepare(spark), base_dir))


def parse_iso_order_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw date text next to its ISO ``yyyy-MM-dd`` reading."""
    raw = read_raw_orders(prepare(spark), base_dir)
    return raw.select(
        F.col("order_date").alias("order_date_text"), parse_iso_date("order_date").alias("order_date")
    )


def clean_orders_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean orders computed from the raw export (nothing written)."""
    return clean_orders(read_raw_orders(prepare(spark), base_dir))


def clean_raw_orders(
    spark: SparkSession, base_dir: str, out_root: str | None = None, database: str = "order_reports"
) -> DataFrame:
    """One typed, valid row per order id (latest valid version).

    Publishes ``<database>.clean_orders`` and ``<database>.cleaning_row_counts``
    (raw, valid and clean rows) as new versions and returns the published
    clean orders."""
    spark = prepare(spark)
    root = out_root or shared_dir(spark, "clean_raw_orders")
    ensure_database(spark, database, f"{root}/{database}.db")
    clean, seen, kept = observed_cleaning(read_raw_orders(spark, base_dir))
    publish(clean, root, "clean_orders", table=f"{database}.clean_orders")
    publish(counts_frame(spark, seen, kept), root, "cleaning_row_counts", table=f"{database}.cleaning_row_counts")
    return spark.table(f"{database}.clean_orders")


def monthly_revenue(
    spark: SparkSession, base_dir: str, out_root: str | None = None, database: str = "order_reports"
) -> DataFrame:
    """Monthly revenue summary of clean orders, in date order.  The summary is
    also written as one headed CSV report, ``<database>.monthly_revenue_report``,
    replacing the previous report."""
    spark = prepare(spark)
    monthly = monthly_summary(clean_orders_from(spark, base_dir))
    root = out_root or shared_dir(spark, "monthly_revenue")
    ensure_database(spark, database, f"{root}/{database}.db")
    publish(monthly.coalesce(1), root, "monthly_revenue_report", table=f"{database}.monthly_revenue_report",
            fmt="csv", options=EXACT_CSV)
    return monthly


def top_revenue_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The single month with the most revenue."""
    return best_month(monthly_summary(clean_orders_from(spark, base_dir)))


def quarantine_raw_orders(
    spark: SparkSession, base_dir: str, out_root: str | None = None, database: str = "order_reports"
) -> DataFrame:
    """Invalid raw rows with the first reason each fails, published as
    ``<database>.quarantined_orders`` and returned."""
    spark = prepare(spark)
    root = out_root or shared_dir(spark, "quarantine_raw_orders")
    ensure_database(spark, database, f"{root}/{database}.db")
    publish(quarantine(read_raw_orders(spark, base_dir)), root, "quarantined_orders",
            table=f"{database}.quarantined_orders")
    return spark.table(f"{database}.quarantined_orders")


def cleaning_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw, valid and clean row counts."""
    return cleaning_counts(read_raw_orders(prepare(spark), base_dir))


def duplicate_raw_order_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated raw order ids with row and version counts."""
    return duplicate_ids(read_raw_orders(prepare(spark), base_dir))


def customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer order count, revenue and first/last order date."""
    return customer_summary(clean_orders_from(spark, base_dir))


def new_customers_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers placing their first clean order, per month."""
    return first_orders_by_month(clean_orders_from(spark, base_dir))


def order_status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean orders per month and status."""
    return status_mix(clean_orders_from(spark, base_dir))


def approx_customers_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers per month."""
    return customers_per_month_estimate(clean_orders_from(spark, base_dir))


def approx_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 order value per month."""
    return order_value_quantiles(clean_orders_from(spark, base_dir))


def approx_heavy_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with a large share of clean orders."""
    return heavy_customers(clean_orders_from(spark, base_dir))


def read_orders_csv(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Round-trip the raw export through a headed CSV folder, read back as text."""
    spark = prepare(spark)
    raw = normalize_names(load(spark, base_dir, "raw_orders"))
    root = out_root or shared_dir(spark, "read_orders_csv")
    path = write_csv(raw, f"{root}/raw_orders_csv/run={new_run_id()}")
    return read_csv(spark, path, schema=all_text_schema(raw.columns))


def order_revenue_report(
    spark: SparkSession, base_dir: str, out_root: str | None = None, database: str = "order_reports"
) -> DataFrame:
    """Whole order job: raw export in; clean orders table, monthly CSV report,
    row counts and the top month out.

    Each run publishes new versions and re-points the tables ``clean_orders``,
    ``monthly_revenue_report`` (CSV) and ``cleaning_row_counts`` in
    ``database``, so a rerun replaces the outputs without duplicating rows.
    Returns the monthly rows with ``is_top_month`` marking the best month.
    """
    spark = prepare(spark)
    root = out_root or shared_dir(spark, "order_revenue_report")
    ensure_database(spark, database, f"{root}/{database}.db")
    cleaned, seen, kept = observed_cleaning(read_raw_orders(spark, base_dir))
    publish(cleaned, root, "clean_orders", table=f"{database}.clean_orders")
    clean = spark.table(f"{database}.clean_orders")
    publish(counts_frame(spark, seen, kept), root, "cleaning_row_counts", table=f"{database}.cleaning_row_counts")

    monthly = monthly_summary(clean)
    publish(monthly.coalesce(1), root, "monthly_revenue_report", table=f"{database}.monthly_revenue_report",
            fmt="csv", options=EXACT_CSV)

    top = best_month(monthly).select("order_year", "order_month", F.lit(True).alias("is_top_month"))
    return (
        monthly.join(top, ["order_year", "order_month"], "left")
        .withColumn("is_top_month", F.coalesce("is_top_month", F.lit(False)))
        .orderBy("order_year", "order_month")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

PARSED_COLUMNS_SQL = """
  CASE WHEN regexp_full_match(trim(order_id, ' '), '[0-9]+')
       THEN TRY_CAST(trim(order_id, ' ') AS BIGINT) END AS p_order_id,
  CASE WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
       THEN CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE) END AS p_order_date,
  CASE WHEN regexp_full_match(trim(order_customer_id, ' '), '[0-9]+')
       THEN TRY_CAST(trim(order_customer_id, ' ') AS BIGINT) END AS p_order_customer_id,
  upper(trim(order_status, ' ')) AS p_order_status,
  CASE WHEN regexp_full_match(trim("sum", ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') OR trim("sum", ' ') = 'NaN'
       THEN TRY_CAST(trim("sum", ' ') AS DOUBLE) END AS p_sum
"""

PARSED_ORDERS_SQL = f"""
SELECT p_order_id AS order_id, p_order_date AS order_date, p_order_customer_id AS order_customer_id,
       p_order_status AS order_status, p_sum AS "sum"
FROM (SELECT {PARSED_COLUMNS_SQL} FROM raw_orders) p
"""

VALID_ORDERS_SQL = f"""
SELECT * FROM ({PARSED_ORDERS_SQL}) p
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND "sum" IS NOT NULL
  AND NOT isnan("sum") AND "sum" >= 0
  AND order_status IN ('CLOSED', 'COMPLETE', 'PENDING', 'PENDING_PAYMENT', 'CANCELED', 'PROCESSING')
"""

CLEAN_ORDERS_SQL = f"""
SELECT order_id, order_date, order_customer_id, order_status, "sum",
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month
FROM ({VALID_ORDERS_SQL}) v
QUALIFY row_number() OVER (
  PARTITION BY order_id
  ORDER BY order_date DESC, "sum" DESC, order_status ASC, order_customer_id ASC NULLS FIRST) = 1
"""

MONTHLY_REVENUE_SQL = f"""
SELECT order_year, order_month,
       CAST(SUM(CAST("sum" AS DECIMAL(30,8))) AS DOUBLE) AS total_revenue,
       CAST(SUM(CAST("sum" AS DECIMAL(30,8))) AS DOUBLE) / COUNT(*) AS avg_order_value,
       COUNT(*) AS total_orders
FROM ({CLEAN_ORDERS_SQL}) c
GROUP BY order_year, order_month
ORDER BY order_year, order_month
"""

TOP_REVENUE_MONTH_SQL = f"""
SELECT * FROM ({MONTHLY_REVENUE_SQL}) m
ORDER BY total_revenue DESC, order_year, order_month
LIMIT 1
"""

ORDER_REVENUE_REPORT_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL}),
t AS (SELECT order_year, order_month FROM m ORDER BY total_revenue DESC, order_year, order_month LIMIT 1)
SELECT m.*, (t.order_year IS NOT NULL) AS is_top_month
FROM m LEFT JOIN t USING (order_year, order_month)
ORDER BY order_year, order_month
"""

QUARANTINE_SQL = f"""
WITH p AS (SELECT *, {PARSED_COLUMNS_SQL} FROM raw_orders),
r AS (
  SELECT order_id, order_date, order_customer_id, order_status, "sum",
    CASE WHEN p_order_id IS NULL THEN 'bad_order_id'
         WHEN p_order_date IS NULL THEN 'bad_order_date'
         WHEN p_sum IS NULL THEN 'bad_sum'
         WHEN isnan(p_sum) THEN 'nan_sum'
         WHEN p_sum < 0 THEN 'negative_sum'
         WHEN p_order_status IS NULL OR p_order_status NOT IN
              ('CLOSED', 'COMPLETE', 'PENDING', 'PENDING_PAYMENT', 'CANCELED', 'PROCESSING')
           THEN 'bad_status' END AS reason
  FROM p)
SELECT * FROM r WHERE reason IS NOT NULL
"""

PARSE_ORDER_FIELDS_SQL = PARSED_ORDERS_SQL

CLEANING_ROW_COUNTS_SQL = f"""
SELECT (SELECT COUNT(*) FROM raw_orders) AS raw_rows,
       (SELECT COUNT(*) FROM ({VALID_ORDERS_SQL}) v) AS valid_rows,
       (SELECT COUNT(DISTINCT order_id) FROM ({VALID_ORDERS_SQL}) v) AS clean_rows
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT order_customer_id, COUNT(*) AS orders,
       CAST(SUM(CAST("sum" AS DECIMAL(30,8))) AS DOUBLE) AS revenue,
       MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
FROM ({CLEAN_ORDERS_SQL}) c
GROUP BY order_customer_id
"""

ORDER_STATUS_MIX_SQL = f"""
SELECT order_year, order_month, order_status, COUNT(*) AS orders,
       CAST(SUM(CAST("sum" AS DECIMAL(30,8))) AS DOUBLE) AS revenue
FROM ({CLEAN_ORDERS_SQL}) c
GROUP BY order_year, order_month, order_status
"""

NEW_CUSTOMERS_PER_MONTH_SQL = f"""
SELECT CAST(year(f) AS INTEGER) AS order_year, CAST(month(f) AS INTEGER) AS order_month, COUNT(*) AS new_customers
FROM (SELECT order_customer_id, MIN(order_date) AS f FROM ({CLEAN_ORDERS_SQL}) c
      WHERE order_customer_id IS NOT NULL GROUP BY order_customer_id) x
GROUP BY 1, 2
"""

DUPLICATE_RAW_ORDER_IDS_SQL = """
WITH k AS (
  SELECT CASE WHEN trim(order_id, ' ') <> '' THEN trim(order_id, ' ') END AS key, *
  FROM raw_orders
), v AS (
  SELECT key, order_id, order_date, order_customer_id, order_status, "sum", COUNT(*) AS n
  FROM k GROUP BY ALL
)
SELECT key AS order_id, SUM(n)::BIGINT AS raw_rows, COUNT(*) AS versions
FROM v GROUP BY key
HAVING SUM(n) >= 2 OR key IS NULL
"""

PARSE_ISO_ORDER_DATES_SQL = """
SELECT order_date AS order_date_text,
  CASE WHEN regexp_full_match(order_date,
         '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?)?')
       THEN CAST(try_strptime(substr(order_date, 1, 10), '%Y-%m-%d') AS DATE) END AS order_date
FROM raw_orders
"""

NORMALIZE_ORDER_HEADERS_SQL = "SELECT * FROM raw_orders"

READ_ORDERS_CSV_SQL = NORMALIZE_ORDER_HEADERS_SQL
