"""Settling customers' payments against their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.operators.ranges import running_total
from lakeprep.plans.sales import REVENUE, revenue_per_order
from lakeprep.session import load, prepare, shared_dir
from lakeprep.sources.catalog import ensure_database, publish


def order_values(orders: DataFrame, details: DataFrame) -> DataFrame:
    """(orderNumber, customerNumber, orderDate, order_value) of orders worth more than nothing."""
    values = revenue_per_order(details).select("orderNumber", F.col("revenue").cast(REVENUE).alias("order_value"))
    return orders.select("orderNumber", "customerNumber", "orderDate").join(values.filter("order_value > 0"), "orderNumber")


def settle(values: DataFrame, received: DataFrame) -> DataFrame:
    """Pay each customer's orders in full, oldest first, from one sum per customer.

    ``values`` comes from ``order_values``, ``received`` has ``customerNumber`` and
    ``received``.  An order is covered by what is left after all earlier ones, so only a
    running total of order values is needed, and a customer with very many orders
    spreads over tasks.
    """
    ordered = running_total(values, ["customerNumber"], ["orderDate", "orderNumber"], "order_value", "__earlier")
    left = F.coalesce("received", F.lit(0)) - F.col("__earlier")
    paid = F.greatest(F.least(left, "order_value"), F.lit(0)).cast(REVENUE)
    return ordered.join(received, "customerNumber", "left").select(
        "orderNumber", "customerNumber", "orderDate", "order_value", paid.alias("paid"), (F.col("order_value") - paid).cast(REVENUE).alias("open_amount")
    )


def money_left_over(values: DataFrame, received: DataFrame) -> DataFrame:
    """(customerNumber, amount) of customers who paid more than all their orders are worth."""
    owed = values.groupBy("customerNumber").agg(F.sum("order_value").alias("owed"))
    amount = F.col("received") - F.coalesce("owed", F.lit(0))
    return received.join(owed, "customerNumber", "left").select("customerNumber", amount.cast(REVENUE).alias("amount")).filter("amount > 0")


def settle_payments(spark: SparkSession, base_dir: str, out_root: str | None = None, database: str = "receivables") -> DataFrame:
    """What every order still owes once its customer's payments are settled.

    Writes the settled orders as table ``settled_orders`` and customers with money left
    over as ``customer_credit`` to ``database``, and returns the former.
    """
    spark = prepare(spark)
    out_root = out_root or shared_dir(spark, "settle_payments")
    ensure_database(spark, database, f"{out_root}/{database}.db")
    values = order_values(load(spark, base_dir, "purchase_orders"), load(spark, base_dir, "order_details"))
    received = load(spark, base_dir, "payments").groupBy("customerNumber").agg(F.sum("amount").alias("received"))
    publish(money_left_over(values, received), out_root, "customer_credit", f"{database}.customer_credit")
    publish(settle(values, received), out_root, "settled_orders", f"{database}.settled_orders")
    return spark.table(f"{database}.settled_orders")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_VALUES_SQL = """
  SELECT o.orderNumber, o.customerNumber, o.orderDate, CAST(SUM(d.quantityOrdered * d.priceEach) AS DECIMAL(31,2)) AS order_value
  FROM purchase_orders o JOIN order_details d USING (orderNumber)
  GROUP BY ALL HAVING SUM(d.quantityOrdered * d.priceEach) > 0"""

SETTLE_PAYMENTS_SQL = f"""
WITH v AS ({_VALUES_SQL}),
r AS (
  SELECT v.*, COALESCE(p.received, 0) - (SUM(order_value) OVER (PARTITION BY v.customerNumber ORDER BY orderDate, orderNumber) - order_value) AS rest
  FROM v LEFT JOIN (SELECT customerNumber, SUM(amount) AS received FROM payments GROUP BY 1) p USING (customerNumber))
SELECT orderNumber, customerNumber, orderDate, order_value,
  CAST(GREATEST(LEAST(rest, order_value), 0) AS DECIMAL(31,2)) AS paid,
  CAST(order_value - GREATEST(LEAST(rest, order_value), 0) AS DECIMAL(31,2)) AS open_amount
FROM r
"""

CUSTOMER_CREDIT_SQL = f"""
SELECT customerNumber, CAST(received - COALESCE(owed, 0) AS DECIMAL(31,2)) AS amount
FROM (SELECT customerNumber, SUM(amount) AS received FROM payments GROUP BY 1)
LEFT JOIN (SELECT customerNumber, SUM(order_value) AS owed FROM ({_VALUES_SQL}) GROUP BY 1) USING (customerNumber)
WHERE received > COALESCE(owed, 0)
"""
