"""What customers buy and how valuable they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.operators.ranges import count_smaller
from lakeprep.plans.orders import CLEAN_ORDERS_SQL, clean_orders_from
from lakeprep.plans.sales import REVENUE, revenue_per_order
from lakeprep.session import cut_lineage, load, prepare

# Products of larger baskets are paired in several tasks.
BASKET_PART = 200


def shared_orders(details: DataFrame) -> DataFrame:
    """(product, other, orders) for every two products that share an order, the smaller code first.

    An order with very many products is split: each of its products belongs to one part
    and meets copies of all others there.  Pairs are summed before they are shuffled.
    """
    lines = details.select("orderNumber", "productCode").distinct()
    parts = lines.groupBy("orderNumber").agg(F.expr(f"(count(*) - 1) DIV {BASKET_PART} + 1").alias("parts")).filter("parts > 1")
    sized = lines.join(parts, "orderNumber", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    ones = sized.select("orderNumber", F.expr("pmod(xxhash64(productCode), parts)").alias("part"), F.col("productCode").alias("product"))
    others = sized.select("orderNumber", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("productCode").alias("other"))
    return ones.join(others, ["orderNumber", "part"]).filter("product < other").groupBy("product", "other").agg(F.count("*").alias("orders"))


def bought_together(details: DataFrame, k: int = 5) -> DataFrame:
    """For each product the ``k`` others that share the most orders with it."""
    pairs = shared_orders(details)
    both = F.array(*[F.struct(F.col(one).alias("productCode"), F.col(two).alias("other_product")) for one, two in (("product", "other"), ("other", "product"))])
    mirrored = pairs.select(F.inline(both), F.col("orders").alias("orders_together"))
    best = Window.partitionBy("productCode").orderBy(F.col("orders_together").desc(), "other_product")
    ranked = mirrored.withColumn("place", F.row_number().over(best).cast("long")).filter(F.col("place") <= k)
    ordered = details.groupBy("productCode").agg(F.countDistinct("orderNumber").alias("orders"))
    return ranked.join(ordered, "productCode").select(
        "productCode", "other_product", "place", "orders_together", (F.col("orders_together") / F.col("orders")).alias("share")
    )


def value_scores(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Last order, number of orders and revenue of each customer, each with a score from 1 to 5.

    A score is one plus the whole part of five times the share of customers with a
    strictly smaller value.  Orders without lines do not count.
    """
    per_order = revenue_per_order(details).join(orders.select("orderNumber", "customerNumber", "orderDate"), "orderNumber")
    customers = cut_lineage(per_order.groupBy("customerNumber").agg(
        F.max("orderDate").alias("last_order"), F.count("*").alias("orders"), F.sum("revenue").cast(REVENUE).alias("revenue")
    ))
    total, columns = customers.count(), customers.columns
    scored = customers
    for value, score in (("last_order", "recency_score"), ("orders", "frequency_score"), ("revenue", "revenue_score")):
        smaller = count_smaller(scored, value, "__smaller")
        scored = smaller.withColumn(score, F.expr(f"1 + 5 * __smaller DIV {max(total, 1)}")).drop("__smaller")
    return scored.select(*columns, "recency_score", "frequency_score", "revenue_score")


def retention(clean: DataFrame) -> DataFrame:
    """How many customers won in each month ordered again in each later month.

    Orders are first reduced to the months in which each customer ordered, so the
    window of a customer with very many orders holds a few rows.
    """
    active = clean.filter("order_customer_id is not null").select("order_customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    joined = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("order_customer_id")))
    counts = joined.groupBy("cohort_month", "month").agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("customers"))).over(Window.partitionBy("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("long")
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", since.alias("months_since"), "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention")
    )


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each product, the five others most often on the same order."""
    return bought_together(load(prepare(spark), base_dir, "order_details"))


def customer_value_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every ordering customer for recency, frequency and revenue."""
    spark = prepare(spark)
    return value_scores(load(spark, base_dir, "purchase_orders"), load(spark, base_dir, "order_details"))


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention of each month's new customers, from clean orders."""
    return retention(clean_orders_from(prepare(spark), base_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT orderNumber, productCode FROM order_details),
n AS (SELECT productCode, COUNT(*) AS orders FROM l GROUP BY 1),
p AS (
  SELECT a.productCode, b.productCode AS other_product, COUNT(*) AS orders_together
  FROM l a JOIN l b ON a.orderNumber = b.orderNumber AND a.productCode <> b.productCode GROUP BY 1, 2)
SELECT productCode, other_product, row_number() OVER w AS place, orders_together, orders_together / orders AS share
FROM p JOIN n USING (productCode)
WINDOW w AS (PARTITION BY productCode ORDER BY orders_together DESC, other_product)
QUALIFY place <= 5
"""

CUSTOMER_VALUE_SCORES_SQL = """
WITH l AS (SELECT orderNumber, SUM(quantityOrdered * priceEach) AS revenue FROM order_details GROUP BY 1),
c AS (
  SELECT customerNumber, MAX(orderDate) AS last_order, COUNT(*) AS orders, CAST(SUM(revenue) AS DECIMAL(31,2)) AS revenue
  FROM purchase_orders JOIN l USING (orderNumber) GROUP BY 1)
SELECT *,
  1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // COUNT(*) OVER () AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS frequency_score,
  1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // COUNT(*) OVER () AS revenue_score
FROM c
"""

CUSTOMER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT order_customer_id, date_trunc('month', order_date) AS month FROM ({CLEAN_ORDERS_SQL}) WHERE order_customer_id IS NOT NULL),
c AS (SELECT order_customer_id, MIN(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT CAST(cohort_month AS DATE) AS cohort_month, datediff('month', cohort_month, month) AS months_since,
  cohort_size, COUNT(*) AS customers, COUNT(*) / cohort_size AS retention
FROM a JOIN c USING (order_customer_id) JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""
