"""Sales analytics over order lines, order headers, customers, products and staff.

Line revenue is ``quantityOrdered * priceEach`` in exact decimal.  Lines are
totalled per order before any join, so the largest table is shrunk by a
map-side combined aggregate first and every later join works on one row per
order, customer or rep.  Join strategies are left to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.functions import full_name, line_amount
from lakeprep.operators.constraints import column_violations, duplicate_keys, orphan_rows
from lakeprep.operators.hierarchy import subtree_sums, walk_to_root
from lakeprep.operators.relational import top_k, unmatched
from lakeprep.session import load, prepare, shared_dir
from lakeprep.sources.catalog import ensure_database, publish

REVENUE = "decimal(31,2)"
WIDE_REVENUE = "decimal(38,2)"

# Declared primary keys of the keyed tables.
DECLARED_KEYS = {
    "products": ["productCode"],
    "employees": ["employeeNumber"],
    "accounts": ["customerNumber"],
    "account_snapshot": ["customerNumber"],
    "purchase_orders": ["orderNumber"],
    "order_details": ["orderNumber", "productCode"],
    "delivery_orders": ["order_id"],
    "cart_requests": ["order_id", "seq"],
}

# Declared references: (child table, column, parent table, parent column).
DECLARED_REFERENCES = [
    ("purchase_orders", "customerNumber", "accounts", "customerNumber"),
    ("order_details", "orderNumber", "purchase_orders", "orderNumber"),
    ("order_details", "productCode", "products", "productCode"),
    ("accounts", "salesRepEmployeeNumber", "employees", "employeeNumber"),
    ("employees", "reportsTo", "employees", "employeeNumber"),
    ("cart_requests", "order_id", "delivery_orders", "order_id"),
]

# Customer text columns: required ones with their length limit, then optional ones.
CUSTOMER_REQUIRED = {
    "customerName": 50,
    "contactLastName": 50,
    "contactFirstName": 50,
    "phone": 50,
    "addressLine1": 50,
    "city": 50,
    "country": 50,
}
CUSTOMER_OPTIONAL = {"addressLine2": 50, "state": 50, "postalCode": 15}

# Parent tables load before the tables that refer to them.
LOAD_ORDER = ["products", "employees", "accounts", "purchase_orders", "order_details"]


# ---------------------------------------------------------------- building blocks


def revenue_per_order(details: DataFrame) -> DataFrame:
    """(orderNumber, revenue, lines, quantity) from order lines."""
    return details.groupBy("orderNumber").agg(
        F.sum(line_amount("quantityOrdered", "priceEach")).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantityOrdered").cast("bigint")).alias("quantity"),
    )


def revenue_per_customer(details: DataFrame, orders: DataFrame) -> DataFrame:
    """(customerNumber, orders, revenue) over orders that have lines."""
    per_order = revenue_per_order(details).join(orders.select("orderNumber", "customerNumber"), "orderNumber")
    return per_order.groupBy("customerNumber").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )


def revenue_per_rep(details: DataFrame, orders: DataFrame, accounts: DataFrame, employees: DataFrame) -> DataFrame:
    """(employeeNumber, revenue) credited through each customer's sales rep;
    customers without a rep, or whose rep is not an employee, drop out."""
    per_customer = revenue_per_customer(details, orders)
    reps = accounts.select("customerNumber", "salesRepEmployeeNumber").filter(
        F.col("salesRepEmployeeNumber").isNotNull()
    )
    per_rep = per_customer.join(reps, "customerNumber").groupBy(
        F.col("salesRepEmployeeNumber").alias("employeeNumber")
    ).agg(F.sum("revenue").alias("revenue"))
    return per_rep.join(employees.select("employeeNumber").distinct(), "employeeNumber")


def revenue_per_product(details: DataFrame) -> DataFrame:
    """(productCode, revenue, quantity) from order lines."""
    return details.groupBy("productCode").agg(
        F.sum(line_amount("quantityOrdered", "priceEach")).alias("revenue"),
        F.sum(F.col("quantityOrdered").cast("bigint")).alias("quantity"),
    )


# ---------------------------------------------------------------- reports


def best_reps(details, orders, accounts, employees, k: int = 5) -> DataFrame:
    """The ``k`` reps with the most revenue; ties go to the smaller number."""
    per_rep = revenue_per_rep(details, orders, accounts, employees)
    named = per_rep.join(employees.select("employeeNumber", "firstName", "lastName"), "employeeNumber")
    ranked = named.select(
        "employeeNumber",
        full_name("firstName", "lastName").alias("sales_rep"),
        F.col("revenue").cast(REVENUE).alias("revenue"),
    )
    return top_k(ranked, [F.col("revenue").desc(), F.col("employeeNumber")], k)


def line_revenue(details: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue of every product line with matched sales, largest first."""
    per_product = revenue_per_product(details).join(products.select("productCode", "productLine"), "productCode")
    return (
        per_product.groupBy("productLine")
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("productLine"))
    )


def never_ordered(products: DataFrame, details: DataFrame) -> DataFrame:
    """Products on no order line (anti join against the distinct ordered codes)."""
    return unmatched(products, details, "productCode").select("productCode", "productName", "productLine")


def orders_by_month(orders: DataFrame) -> DataFrame:
    """Orders per year and month of ``orderDate``, every status, no date filter."""
    return (
        orders.groupBy(
            F.year("orderDate").cast("int").alias("order_year"), F.month("orderDate").cast("int").alias("order_month")
        )
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("order_year", "order_month")
    )


def most_ordered(details: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest total quantity; ties to the smaller code."""
    per_product = revenue_per_product(details).join(products.select("productCode", "productName"), "productCode")
    ranked = per_product.select("productCode", "productName", F.col("quantity").alias("total_quantity"))
    return top_k(ranked, [F.col("total_quantity").desc(), F.col("productCode")], k)


def status_counts(orders: DataFrame) -> DataFrame:
    """Orders per exact status text."""
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))


def totals_per_order(details: DataFrame) -> DataFrame:
    """Lines, total quantity and value per order number found in the lines."""
    return revenue_per_order(details).select(
        "orderNumber",
        F.col("lines").alias("line_count"),
        F.col("quantity").alias("total_quantity"),
        F.col("revenue").alias("order_total"),
    )


def country_month_revenue(details: DataFrame, orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Revenue per customer country and order month."""
    heads = orders.select(
        "orderNumber",
        "customerNumber",
        F.year("orderDate").cast("int").alias("order_year"),
        F.month("orderDate").cast("int").alias("order_month"),
    )
    per_customer_month = (
        revenue_per_order(details)
        .join(heads, "orderNumber")
        .groupBy("customerNumber", "order_year", "order_month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return (
        per_customer_month.join(accounts.select("customerNumber", "country"), "customerNumber")
        .groupBy("country", "order_year", "order_month")
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    )


def shipping_by_month(orders: DataFrame) -> DataFrame:
    """Orders, shipped, late (shipped after required) and mean days to ship per month."""
    shipped = F.col("shippedDate").isNotNull()
    return orders.groupBy(
        F.year("orderDate").cast("int").alias("order_year"), F.month("orderDate").cast("int").alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(shipped).alias("shipped"),
        F.count_if(F.col("shippedDate") > F.col("requiredDate")).alias("late"),
        F.avg(F.datediff("shippedDate", "orderDate")).alias("avg_ship_days"),
    )


def running_monthly_revenue(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per order month and the running total since the first month.

    The running total is a window over the monthly rows (one per calendar
    month), which are few whatever the data size."""
    heads = orders.select(
        "orderNumber",
        F.year("orderDate").cast("int").alias("order_year"),
        F.month("orderDate").cast("int").alias("order_month"),
    )
    monthly = (
        revenue_per_order(details)
        .join(heads, "orderNumber")
        .groupBy("order_year", "order_month")
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    )
    running = Window.orderBy("order_year", "order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_revenue", F.sum("revenue").over(running).cast(WIDE_REVENUE))


def revenue_per_office(details, orders, accounts, employees) -> DataFrame:
    """Revenue and reps with revenue per office of the rep."""
    per_rep = revenue_per_rep(details, orders, accounts, employees)
    offices = employees.select("employeeNumber", "officeCode")
    return (
        per_rep.join(offices, "employeeNumber")
        .groupBy("officeCode")
        .agg(F.count_distinct("employeeNumber").alias("reps"), F.sum("revenue").cast(REVENUE).alias("revenue"))
    )


def silent_customers(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Master customers that never placed an order."""
    return unmatched(accounts, orders, "customerNumber").select("customerNumber", "customerName", "country")


def team_revenue(details, orders, accounts, employees) -> DataFrame:
    """Own rep revenue per employee (zero when none) and the revenue of the
    whole team below them at any depth, each teammate counted once."""
    per_rep = revenue_per_rep(details, orders, accounts, employees)
    staff = employees.select("employeeNumber").distinct()
    own = staff.join(per_rep, "employeeNumber", "left").select(
        "employeeNumber", F.coalesce("revenue", F.lit(0)).cast(WIDE_REVENUE).alias("own_revenue")
    )
    totals = subtree_sums(employees, "employeeNumber", "reportsTo", own, "own_revenue")
    return own.join(totals, "employeeNumber").select("employeeNumber", "own_revenue", F.col("total").cast(WIDE_REVENUE).alias("team_revenue"))


def payment_balances(payments: DataFrame, details: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments, order-line revenue and what is still owed, per customer with either."""
    paid = payments.groupBy("customerNumber").agg(F.count("*").alias("payments"), F.sum("amount").cast("decimal(20,2)").alias("paid"))
    ordered = revenue_per_customer(details, orders).select("customerNumber", F.col("revenue").cast("decimal(31,2)").alias("ordered"))
    none = F.lit(0)
    both = paid.join(ordered, "customerNumber", "full").select(
        "customerNumber", F.coalesce("payments", none).alias("payments"), F.coalesce("paid", none.cast("decimal(20,2)")).alias("paid"),
        F.coalesce("ordered", none.cast("decimal(31,2)")).alias("ordered"),
    )
    return both.withColumn("balance", (F.col("ordered") - F.col("paid")).cast("decimal(32,2)"))


def office_customers(offices: DataFrame, employees: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every office with its reps and the customers they serve; once without any."""
    served = accounts.join(employees, accounts["salesRepEmployeeNumber"] == employees["employeeNumber"]).select(
        "officeCode", "employeeNumber", full_name("firstName", "lastName").alias("rep_name"), "customerNumber", "customerName"
    )
    return offices.join(served, "officeCode", "left").select(*offices.columns, *served.columns[1:])


def open_order_exposure(details: DataFrame, orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per customer with a credit limit and open orders (not shipped, not
    cancelled): how many, their order-line value, and whether it exceeds the limit."""
    open_heads = orders.filter(F.col("shippedDate").isNull() & (F.col("status") != "Cancelled")).select(
        "orderNumber", "customerNumber"
    )
    per_customer = (
        revenue_per_order(details)
        .join(open_heads, "orderNumber")
        .groupBy("customerNumber")
        .agg(F.count(F.lit(1)).alias("open_orders"), F.sum("revenue").cast(REVENUE).alias("open_value"))
    )
    limits = accounts.filter(F.col("creditLimit").isNotNull()).select("customerNumber", "creditLimit")
    return per_customer.join(limits, "customerNumber").select(
        "customerNumber", "creditLimit", "open_orders", "open_value",
        (F.col("open_value") > F.col("creditLimit")).alias("over_limit"),
    )


def key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated or NULL declared-key values over the given tables."""
    parts = [duplicate_keys(df, DECLARED_KEYS[name], name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reference_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Checked and orphan counts per declared reference among the given tables."""
    parts = [
        orphan_rows(tables[c], col, tables[p], pcol, f"{c}.{col}")
        for c, col, p, pcol in DECLARED_REFERENCES
        if c in tables and p in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_column_report(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL and over-long counts per customer column, for each given customer table."""
    parts = [column_violations(df, name, CUSTOMER_REQUIRED, CUSTOMER_OPTIONAL) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs over a table folder


def _t(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    spark = prepare(spark)
    return [load(spark, base_dir, n) for n in names]


def top_sales_reps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five reps whose customers brought the most order-line revenue."""
    return best_reps(*_t(spark, base_dir, "order_details", "purchase_orders", "accounts", "employees"))


def product_line_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of every product line with sales, largest first."""
    return line_revenue(*_t(spark, base_dir, "order_details", "products"))


def unsold_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products on no order line."""
    return never_ordered(*_t(spark, base_dir, "products", "order_details"))


def orders_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales orders per year and month."""
    return orders_by_month(*_t(spark, base_dir, "purchase_orders"))


def top_products_by_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten products ordered in the largest quantity."""
    return most_ordered(*_t(spark, base_dir, "order_details", "products"))


def distinct_order_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct order statuses with their order counts."""
    return status_counts(*_t(spark, base_dir, "purchase_orders"))


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-order line count, quantity and value."""
    return totals_per_order(*_t(spark, base_dir, "order_details"))


def customer_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer orders with lines and their revenue."""
    out = revenue_per_customer(*_t(spark, base_dir, "order_details", "purchase_orders"))
    return out.select("customerNumber", "orders", F.col("revenue").cast(REVENUE).alias("revenue"))


def revenue_by_country_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per customer country and order month."""
    return country_month_revenue(*_t(spark, base_dir, "order_details", "purchase_orders", "accounts"))


def late_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipping punctuality per order month."""
    return shipping_by_month(*_t(spark, base_dir, "purchase_orders"))


def monthly_running_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue with its running total."""
    return running_monthly_revenue(*_t(spark, base_dir, "order_details", "purchase_orders"))


def office_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per sales office."""
    return revenue_per_office(*_t(spark, base_dir, "order_details", "purchase_orders", "accounts", "employees"))


def credit_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open order value against each customer's credit limit."""
    return open_order_exposure(*_t(spark, base_dir, "order_details", "purchase_orders", "accounts"))


def customers_without_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers that never ordered."""
    return silent_customers(*_t(spark, base_dir, "accounts", "purchase_orders"))


def reporting_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth below the top and the head of each employee's reporting chain."""
    (employees,) = _t(spark, base_dir, "employees")
    walked = walk_to_root(employees, "employeeNumber", "reportsTo")
    return walked.select("employeeNumber", "depth", F.col("top").alias("top_manager"))


def rep_team_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own and whole-team revenue per employee."""
    return team_revenue(*_t(spark, base_dir, "order_details", "purchase_orders", "accounts", "employees"))


def payments_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments received against order-line revenue per customer."""
    return payment_balances(*_t(spark, base_dir, "payments", "order_details", "purchase_orders"))


def offices_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offices with their reps and customers."""
    return office_customers(*_t(spark, base_dir, "offices", "employees", "accounts"))


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL or repeated declared-key values in the keyed tables."""
    names = list(DECLARED_KEYS)
    return key_report(dict(zip(names, _t(spark, base_dir, *names))))


def column_violations_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL and over-long counts per customer column in master and snapshot."""
    names = ["accounts", "account_snapshot"]
    return customer_column_report(dict(zip(names, _t(spark, base_dir, *names))))


def orphan_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan counts per declared reference."""
    names = sorted({t for c, _, p, _ in DECLARED_REFERENCES for t in (c, p)})
    return reference_report(dict(zip(names, _t(spark, base_dir, *names))))


def lookup_account(spark: SparkSession, base_dir: str, customer_number: int = 1) -> DataFrame:
    """The master row of one customer key (filter pushed into the scan)."""
    (accounts,) = _t(spark, base_dir, "accounts")
    return accounts.filter(F.col("customerNumber") == F.lit(customer_number))


def load_sales_tables(
    spark: SparkSession, base_dir: str, out_root: str | None = None, database: str = "sales"
) -> DataFrame:
    """Load the sales tables into typed catalog tables, parents first, then write
    the key, column and reference check reports next to them.

    Values and types are stored unchanged.  Each table is published as a new
    version and the catalog entry re-pointed, replacing earlier loads.  Check
    failures are reported in ``key_violations``, ``column_violations`` and
    ``orphan_rows``; nothing is fixed.  Returns (table_name, row_count).
    """
    spark = prepare(spark)
    root = out_root or shared_dir(spark, "load_sales_tables")
    ensure_database(spark, database, f"{root}/{database}.db")
    for name in LOAD_ORDER:
        publish(load(spark, base_dir, name), root, name, table=f"{database}.{name}")
    loaded = {name: spark.table(f"{database}.{name}") for name in LOAD_ORDER}

    publish(key_report(loaded), root, "key_violations", table=f"{database}.key_violations")
    publish(customer_column_report({"accounts": loaded["accounts"]}), root, "column_violations",
            table=f"{database}.column_violations")
    publish(reference_report(loaded), root, "orphan_rows", table=f"{database}.orphan_rows")

    counts = [
        df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name, df in loaded.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LINE = "CAST(d.quantityOrdered AS DECIMAL(10,0)) * d.priceEach"

TOP_SALES_REPS_SQL = f"""
SELECT e.employeeNumber, e.firstName || ' ' || e.lastName AS sales_rep,
       CAST(SUM({_LINE}) AS DECIMAL(31,2)) AS revenue
FROM order_details d
JOIN purchase_orders o ON d.orderNumber = o.orderNumber
JOIN accounts a ON o.customerNumber = a.customerNumber
JOIN employees e ON a.salesRepEmployeeNumber = e.employeeNumber
GROUP BY e.employeeNumber, e.firstName, e.lastName
ORDER BY revenue DESC, e.employeeNumber
LIMIT 5
"""

PRODUCT_LINE_REVENUE_SQL = f"""
SELECT p.productLine, CAST(SUM({_LINE}) AS DECIMAL(31,2)) AS revenue
FROM order_details d JOIN products p ON d.productCode = p.productCode
GROUP BY p.productLine
ORDER BY revenue DESC, p.productLine
"""

UNSOLD_PRODUCTS_SQL = """
SELECT p.productCode, p.productName, p.productLine
FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.productCode = p.productCode)
"""

ORDERS_PER_MONTH_SQL = """
SELECT CAST(year(orderDate) AS INTEGER) AS order_year, CAST(month(orderDate) AS INTEGER) AS order_month,
       COUNT(*) AS orders
FROM purchase_orders GROUP BY 1, 2 ORDER BY 1, 2
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = """
SELECT p.productCode, p.productName, CAST(SUM(d.quantityOrdered) AS BIGINT) AS total_quantity
FROM order_details d JOIN products p ON d.productCode = p.productCode
GROUP BY p.productCode, p.productName
ORDER BY total_quantity DESC, p.productCode
LIMIT 10
"""

DISTINCT_ORDER_STATUSES_SQL = "SELECT status, COUNT(*) AS orders FROM purchase_orders GROUP BY status"

ORDER_TOTALS_SQL = f"""
SELECT d.orderNumber, COUNT(*) AS line_count, CAST(SUM(d.quantityOrdered) AS BIGINT) AS total_quantity,
       CAST(SUM({_LINE}) AS DECIMAL(31,2)) AS order_total
FROM order_details d GROUP BY d.orderNumber
"""

CUSTOMER_REVENUE_SQL = f"""
SELECT o.customerNumber, COUNT(DISTINCT o.orderNumber) AS orders,
       CAST(SUM({_LINE}) AS DECIMAL(31,2)) AS revenue
FROM order_details d JOIN purchase_orders o ON d.orderNumber = o.orderNumber
GROUP BY o.customerNumber
"""

REVENUE_BY_COUNTRY_MONTH_SQL = f"""
SELECT a.country, CAST(year(o.orderDate) AS INTEGER) AS order_year,
       CAST(month(o.orderDate) AS INTEGER) AS order_month,
       CAST(SUM({_LINE}) AS DECIMAL(31,2)) AS revenue
FROM order_details d
JOIN purchase_orders o ON d.orderNumber = o.orderNumber
JOIN accounts a ON o.customerNumber = a.customerNumber
GROUP BY 1, 2, 3
"""

LATE_SHIPMENTS_SQL = """
SELECT CAST(year(orderDate) AS INTEGER) AS order_year, CAST(month(orderDate) AS INTEGER) AS order_month,
       COUNT(*) AS orders, COUNT(shippedDate) AS shipped,
       COUNT(*) FILTER (WHERE shippedDate > requiredDate) AS late,
       AVG(datediff('day', orderDate, shippedDate)) AS avg_ship_days
FROM purchase_orders GROUP BY 1, 2
"""

MONTHLY_RUNNING_REVENUE_SQL = f"""
WITH m AS (
  SELECT CAST(year(o.orderDate) AS INTEGER) AS order_year, CAST(month(o.orderDate) AS INTEGER) AS order_month,
         CAST(SUM({_LINE}) AS DECIMAL(31,2)) AS revenue
  FROM order_details d JOIN purchase_orders o ON d.orderNumber = o.orderNumber
  GROUP BY 1, 2)
SELECT order_year, order_month, revenue,
       CAST(SUM(revenue) OVER (ORDER BY order_year, order_month) AS DECIMAL(38,2)) AS running_revenue
FROM m
"""

OFFICE_REVENUE_SQL = f"""
SELECT e.officeCode, COUNT(DISTINCT e.employeeNumber) AS reps, CAST(SUM({_LINE}) AS DECIMAL(31,2)) AS revenue
FROM order_details d
JOIN purchase_orders o ON d.orderNumber = o.orderNumber
JOIN accounts a ON o.customerNumber = a.customerNumber
JOIN employees e ON a.salesRepEmployeeNumber = e.employeeNumber
GROUP BY e.officeCode
"""

CREDIT_EXPOSURE_SQL = f"""
SELECT a.customerNumber, a.creditLimit, COUNT(DISTINCT o.orderNumber) AS open_orders,
       CAST(SUM({_LINE}) AS DECIMAL(31,2)) AS open_value,
       SUM({_LINE}) > a.creditLimit AS over_limit
FROM order_details d
JOIN purchase_orders o ON d.orderNumber = o.orderNumber
JOIN accounts a ON o.customerNumber = a.customerNumber
WHERE o.shippedDate IS NULL AND o.status <> 'Cancelled' AND a.creditLimit IS NOT NULL
GROUP BY a.customerNumber, a.creditLimit
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT a.customerNumber, a.customerName, a.country FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.customerNumber = a.customerNumber)
"""

REPORTING_CHAIN_SQL = """
WITH RECURSIVE walk(start, cur, depth, path) AS (
  SELECT employeeNumber, employeeNumber, 0, [employeeNumber] FROM employees
  UNION ALL
  SELECT w.start, e.reportsTo, w.depth + 1, list_append(w.path, e.reportsTo)
  FROM walk w JOIN employees e ON e.employeeNumber = w.cur
  WHERE e.reportsTo IN (SELECT employeeNumber FROM employees)
    AND NOT list_contains(w.path, e.reportsTo)
), fin AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start)
SELECT f.start AS employeeNumber,
       CASE WHEN p.employeeNumber IS NULL THEN CAST(f.depth AS INTEGER) END AS depth,
       CASE WHEN p.employeeNumber IS NULL THEN f.cur END AS top_manager
FROM fin f JOIN employees e ON e.employeeNumber = f.cur
LEFT JOIN employees p ON p.employeeNumber = e.reportsTo
"""

REP_TEAM_REVENUE_SQL = f"""
WITH RECURSIVE rep AS (
  SELECT a.salesRepEmployeeNumber AS employeeNumber, SUM({_LINE}) AS revenue
  FROM order_details d
  JOIN purchase_orders o ON d.orderNumber = o.orderNumber
  JOIN accounts a ON o.customerNumber = a.customerNumber
  GROUP BY 1
), own AS (
  SELECT e.employeeNumber, CAST(COALESCE(r.revenue, 0) AS DECIMAL(38,2)) AS own_revenue
  FROM employees e LEFT JOIN rep r ON r.employeeNumber = e.employeeNumber
), up(node, anc, path) AS (
  SELECT employeeNumber, employeeNumber, [employeeNumber] FROM employees
  UNION ALL
  SELECT u.node, e.reportsTo, list_append(u.path, e.reportsTo)
  FROM up u JOIN employees e ON e.employeeNumber = u.anc
  WHERE e.reportsTo IN (SELECT employeeNumber FROM employees) AND NOT list_contains(u.path, e.reportsTo)
), pairs AS (SELECT DISTINCT node, anc FROM up)
SELECT o.employeeNumber, o.own_revenue, CAST(SUM(c.own_revenue) AS DECIMAL(38,2)) AS team_revenue
FROM pairs p JOIN own c ON c.employeeNumber = p.node JOIN own o ON o.employeeNumber = p.anc
GROUP BY o.employeeNumber, o.own_revenue
"""

KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name,
  CASE WHEN {' OR '.join(f'{k} IS NULL' for k in ks)} THEN NULL
       ELSE {" || '|' || ".join(f'CAST({k} AS VARCHAR)' for k in ks)} END AS key_text,
  COUNT(*) AS rows
FROM {t}
GROUP BY ALL
HAVING COUNT(*) >= 2 OR key_text IS NULL"""
    for t, ks in DECLARED_KEYS.items()
)

COLUMN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
  {f'COUNT(*) FILTER (WHERE {c} IS NULL)' if c in CUSTOMER_REQUIRED else 'CAST(0 AS BIGINT)'} AS nulls,
  COUNT(*) FILTER (WHERE length({c}) > {n}) AS too_long
FROM {t}"""
    for t in ("accounts", "account_snapshot")
    for c, n in {**CUSTOMER_REQUIRED, **CUSTOMER_OPTIONAL}.items()
)

ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{col}' AS reference, COUNT({col}) AS checked,
  COUNT(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL))
    AS orphans
FROM {c}"""
    for c, col, p, pcol in DECLARED_REFERENCES
)

LOOKUP_ACCOUNT_SQL = "SELECT * FROM accounts WHERE customerNumber = 1"

LOAD_SALES_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in LOAD_ORDER
)

PAYMENTS_BY_CUSTOMER_SQL = """
WITH p AS (SELECT customerNumber, COUNT(*) AS payments, SUM(amount) AS paid FROM payments GROUP BY ALL),
o AS (SELECT customerNumber, SUM(quantityOrdered * priceEach) AS ordered
      FROM order_details JOIN purchase_orders USING (orderNumber) GROUP BY ALL)
SELECT customerNumber, COALESCE(payments, 0) AS payments, COALESCE(paid, 0) AS paid, COALESCE(ordered, 0) AS ordered,
       COALESCE(ordered, 0) - COALESCE(paid, 0) AS balance
FROM p FULL JOIN o USING (customerNumber)
"""

OFFICES_DIRECTORY_SQL = """
SELECT o.*, s.employeeNumber, s.rep_name, s.customerNumber, s.customerName
FROM offices o LEFT JOIN (
  SELECT e.officeCode, e.employeeNumber, e.firstName || ' ' || e.lastName AS rep_name, a.customerNumber, a.customerName
  FROM employees e JOIN accounts a ON a.salesRepEmployeeNumber = e.employeeNumber
) s USING (officeCode)
"""
