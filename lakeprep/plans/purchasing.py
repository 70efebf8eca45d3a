"""Forecasting what products will sell, and what to buy for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.session import load, prepare, shared_dir
from lakeprep.sources.catalog import ensure_database, publish

# How far a forecast moves towards each month's demand; every product takes the weight that fits it best.
WEIGHTS = [w / 10 for w in range(1, 10)]
# Weights whose errors differ by no more than this part fit equally well.
TIE = 1e-9


def monthly_demand(orders: DataFrame, details: DataFrame) -> DataFrame:
    """(productCode, month, quantity) of all months with order lines; ``month`` counts from year 0."""
    months = orders.select("orderNumber", _month(F.col("orderDate")).alias("month"))
    # Lines are summed by order first, so that repeated products of an order are joined once.
    lines = details.groupBy("orderNumber", "productCode").agg(F.sum(F.col("quantityOrdered").cast("long")).alias("quantity"))
    return lines.join(months, "orderNumber").groupBy("productCode", "month").agg(F.sum("quantity").alias("quantity"))


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _smoothed(series: Column, weight: float) -> Column:
    """Final forecast with ``weight``, and the summed squared errors on the way."""

    def step(state: Column, demand: Column) -> Column:
        error = demand - state["forecast"]
        return F.struct((state["error"] + error * error).alias("error"), (state["forecast"] + weight * error).alias("forecast"))

    start = F.struct(F.lit(0.0).alias("error"), series[0].alias("forecast"))
    return F.aggregate(F.slice(series, F.lit(2), F.size(series)), start, step)


def forecast_demand(products: DataFrame, orders: DataFrame, details: DataFrame) -> DataFrame:
    """(productCode, next_month, forecast) by exponential smoothing, for every product.

    A product's months form one array, which has an entry for each calendar month of
    the order history and so stays short however many lines the product has.  Months
    without lines count as 0.  Without dated orders there are no forecasts.
    """
    first, last = orders.agg(F.min(_month(F.col("orderDate"))), F.max(_month(F.col("orderDate")))).first()
    if first is None:
        first, last, products = 0, 0, products.limit(0)
    entries = F.map_from_entries(F.collect_list(F.struct("month", F.col("quantity").cast("double"))))
    sold = monthly_demand(orders, details).filter("month is not null").groupBy("productCode").agg(entries.alias("sold"))
    months = F.sequence(F.lit(first), F.lit(last))
    series = F.transform(months, lambda month: F.coalesce(F.try_element_at("sold", month), F.lit(0.0)))
    fitted = products.select("productCode").join(sold, "productCode", "left").withColumn("series", series).withColumn("fits", F.array(*[_smoothed(F.col("series"), w) for w in WEIGHTS]))
    fitted = fitted.withColumn("least", F.array_min(F.transform("fits", lambda fit: fit["error"])))
    best = F.filter("fits", lambda fit: fit["error"] <= F.col("least") * (1 + TIE))[0]
    return fitted.select("productCode", F.make_date(F.lit((last + 1) // 12), F.lit((last + 1) % 12 + 1), F.lit(1)).alias("next_month"), best["forecast"].alias("forecast"))


def plan_purchasing(spark: SparkSession, base_dir: str, out_root: str | None = None, database: str = "purchasing") -> DataFrame:
    """Demand of every product in the coming month, and how much to buy beyond the stock.

    Writes the plan as table ``purchase_plan`` and the products to buy as
    ``purchase_list`` to ``database``, and returns the former.
    """
    spark = prepare(spark)
    out_root = out_root or shared_dir(spark, "plan_purchasing")
    ensure_database(spark, database, f"{out_root}/{database}.db")
    products = load(spark, base_dir, "products")
    forecasts = forecast_demand(products, load(spark, base_dir, "purchase_orders"), load(spark, base_dir, "order_details"))
    missing = F.ceil(F.round("forecast", 6) - F.col("quantityInStock")).cast("long")
    plan = forecasts.join(products.select("productCode", "quantityInStock"), "productCode").select(
        "productCode", "next_month", "forecast", F.greatest(missing, F.lit(0)).cast("long").alias("buy_quantity")
    )
    publish(plan, out_root, "purchase_plan", f"{database}.purchase_plan")
    publish(spark.table(f"{database}.purchase_plan").filter("buy_quantity > 0"), out_root, "purchase_list", f"{database}.purchase_list")
    return spark.table(f"{database}.purchase_plan")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PLAN_PURCHASING_SQL = """
WITH RECURSIVE span AS (
  SELECT CAST(date_trunc('month', MIN(orderDate)) AS DATE) AS low, CAST(date_trunc('month', MAX(orderDate)) AS DATE) AS high FROM purchase_orders),
demand AS (
  SELECT productCode, CAST(date_trunc('month', orderDate) AS DATE) AS month, SUM(quantityOrdered) AS quantity
  FROM order_details JOIN purchase_orders USING (orderNumber) GROUP BY ALL),
series AS (
  SELECT p.productCode, date_diff('month', low, m.month) AS i, CAST(COALESCE(quantity, 0) AS DOUBLE) AS quantity
  FROM products p CROSS JOIN (SELECT low, CAST(UNNEST(generate_series(low, high, INTERVAL 1 MONTH)) AS DATE) AS month FROM span) m
  LEFT JOIN demand d ON d.productCode = p.productCode AND d.month = m.month),
smooth AS (
  SELECT productCode, w, i, quantity AS forecast, CAST(0 AS DOUBLE) AS error FROM series, range(1, 10) t(w) WHERE i = 0
  UNION ALL
  SELECT s.productCode, w, s.i, forecast + w / 10.0::DOUBLE * (quantity - forecast), error + (quantity - forecast) * (quantity - forecast)
  FROM smooth JOIN series s ON s.productCode = smooth.productCode AND s.i = smooth.i + 1),
fits AS (
  SELECT *, MIN(error) OVER (PARTITION BY productCode) AS least FROM smooth WHERE i = (SELECT MAX(i) FROM series)),
best AS (
  SELECT productCode, arg_min(forecast, w) AS forecast FROM fits WHERE error <= least * (1 + 1e-9) GROUP BY 1)
SELECT productCode, CAST(high + INTERVAL 1 MONTH AS DATE) AS next_month, forecast,
  CAST(GREATEST(CEIL(ROUND(forecast, 6) - quantityInStock), 0) AS BIGINT) AS buy_quantity
FROM best JOIN products USING (productCode), span
"""
