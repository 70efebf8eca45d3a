"""Shop order billing: validate typed input, allocate shared stock, bill, and
render receipts.

Inputs are the cart requests (item code and quantity as typed), the order
headers (customer details and distance as typed) and the product catalogue
(price and stock).  Every rejected row is kept with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.functions import parse_finite_number, parse_int_text
from lakeprep.operators.allocation import GRANTED, allocate_stock
from lakeprep.session import cut_lineage, load, prepare, shared_dir
from lakeprep.sources.catalog import ensure_database, publish

# Delivery tiers: (upper bound in km, inclusive; charge).  Beyond the last
# bound there is no delivery.
DELIVERY_TIERS = ((15, 50), (30, 100))
MAX_DELIVERY_KM = DELIVERY_TIERS[-1][0]

MONEY = "decimal(38,2)"


def validate_requests(requests: DataFrame, products: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each cart request with its trimmed code, parsed quantity and the first
    reason it is rejected (NULL when valid); ``keep`` names input columns to
    carry along (the arrival time, for allocation)."""
    code = F.trim("item_code")
    qty_text = F.trim("qty")
    known = products.select(F.col("productCode").alias("__known")).distinct()
    typed = requests.select("order_id", "seq", code.alias("item_code"), qty_text.alias("__qty_text"), *keep)
    joined = typed.join(known, typed["item_code"] == known["__known"], "left")
    qty = parse_int_text("__qty_text")
    reason = (
        F.when(F.col("item_code").isNull() | (F.col("item_code") == ""), "blank_item")
        .when(F.col("__known").isNull(), "unknown_item")
        .when(F.col("__qty_text").isNull() | (F.col("__qty_text") == ""), "blank_qty")
        .when(qty.isNull(), "bad_qty")
        .when(qty < 1, "qty_below_1")
    )
    return joined.select("order_id", "seq", "item_code", qty.alias("qty"), reason.alias("reason"), *keep)


def validate_headers(headers: DataFrame) -> DataFrame:
    """Each order header with trimmed text, the parsed distance when valid and the
    first reason it is rejected (NULL when valid)."""
    name, phone, address, dist = (F.trim(c) for c in ("name", "phone", "address", "distance"))
    d = parse_finite_number(dist)
    bad_distance = d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf"))) | (d < 0)
    reason = F.when(name.isNull() | (name == ""), "blank_name").when(bad_distance, "bad_distance")
    out = headers.select(
        "order_id",
        name.alias("name"),
        phone.alias("phone"),
        address.alias("address"),
        d.alias("__d"),
        "accepts_pickup",
        "billed_at",
        reason.alias("reason"),
    )
    return out.select(
        "order_id", "name", "phone", "address",
        F.when(F.col("reason").isNull(), F.col("__d")).alias("distance_km"),
        "accepts_pickup", "billed_at", "reason",
    )


def delivery_charge(distance_km: Column) -> Column:
    """Charge of the first tier whose bound covers the distance; NULL beyond all."""
    expr = None
    for bound, charge in DELIVERY_TIERS:
        expr = (F.when if expr is None else expr.when)(distance_km <= bound, F.lit(charge))
    return expr.cast("int")


def charges(valid_headers: DataFrame) -> DataFrame:
    """Delivery charge for each accepted header."""
    return valid_headers.select("order_id", "distance_km", delivery_charge(F.col("distance_km")).alias("delivery_charge"))


def eligible(valid_headers: DataFrame) -> DataFrame:
    """Accepted headers that can be fulfilled: within delivery range, or the
    customer accepts pickup (NULL counts as no)."""
    return valid_headers.filter(
        (F.col("distance_km") <= MAX_DELIVERY_KM) | F.coalesce(F.col("accepts_pickup"), F.lit(False))
    )


def allocation(checked_requests: DataFrame, checked_headers: DataFrame, products: DataFrame) -> DataFrame:
    """Grant or refuse each valid request of an eligible order against the shared
    product stock, in order of (requested_at, order_id, seq).  The checked
    requests must carry ``requested_at``."""
    valid_headers = checked_headers.filter(F.col("reason").isNull())
    orders_ok = eligible(valid_headers).select("order_id")
    valid = checked_requests.filter(F.col("reason").isNull()).join(orders_ok, "order_id", "left_semi")
    timed = valid.select("order_id", "seq", F.col("item_code").alias("productCode"), "qty", "requested_at")
    stock = products.select("productCode", F.col("quantityInStock").alias("stock"))
    out = allocate_stock(
        timed,
        stock,
        item="productCode",
        qty="qty",
        order=["requested_at", "order_id", "seq"],
        key=["order_id", "seq"],
    )
    return out.select("order_id", "seq", "productCode", "qty", "status", "stock_left")


def cart_lines_of(allocated: DataFrame, products: DataFrame) -> DataFrame:
    """Granted requests merged per (order, product) into numbered cart lines with
    price, subtotal and the order's item total."""
    granted = allocated.filter(F.col("status") == GRANTED)
    merged = granted.groupBy("order_id", "productCode").agg(
        F.sum(F.col("qty").cast("bigint")).alias("qty"), F.min("seq").alias("__first_seq")
    )
    priced = merged.join(products.select("productCode", "productName", F.col("MSRP").alias("price")), "productCode")
    per_order = Window.partitionBy("order_id")
    numbered = priced.withColumn(
        "line_no", F.row_number().over(per_order.orderBy("__first_seq")).cast("int")
    ).withColumn("subtotal", (F.col("qty").cast("decimal(20,0)") * F.col("price")).cast("decimal(31,2)"))
    return numbered.select(
        "order_id", "line_no", "productCode", "productName", "qty", "price", "subtotal",
        F.sum("subtotal").over(per_order).cast(MONEY).alias("items_total"),
    )


def bills_of(lines: DataFrame, checked_headers: DataFrame, checked_requests: DataFrame) -> DataFrame:
    """One bill per eligible order with cart lines (delivery or pickup) and one
    ``cancelled`` row per accepted header that is out of range without pickup
    but had an accepted request."""
    valid_headers = checked_headers.filter(F.col("reason").isNull())
    ok = eligible(valid_headers)
    totals = lines.groupBy("order_id").agg(F.sum("subtotal").cast(MONEY).alias("items_total"))
    delivered = F.col("distance_km") <= MAX_DELIVERY_KM
    charge = F.when(delivered, delivery_charge(F.col("distance_km"))).otherwise(F.lit(0)).cast("int")
    billed = ok.join(totals, "order_id").select(
        "order_id",
        F.when(delivered, "delivery").otherwise("pickup").alias("outcome"),
        "items_total",
        charge.alias("delivery_charge"),
    ).withColumn("total_payable", (F.col("items_total") + F.col("delivery_charge")).cast(MONEY))
    accepted = checked_requests.filter(F.col("reason").isNull()).select("order_id")
    cancelled = (
        valid_headers.join(ok.select("order_id"), "order_id", "left_anti")
        .join(accepted, "order_id", "left_semi")
        .select(
            "order_id",
            F.lit("cancelled").alias("outcome"),
            F.lit(None).cast(MONEY).alias("items_total"),
            F.lit(None).cast("int").alias("delivery_charge"),
            F.lit(None).cast(MONEY).alias("total_payable"),
        )
    )
    return billed.unionByName(cancelled)


def receipts_of(bills: DataFrame, lines: DataFrame, checked_headers: DataFrame) -> DataFrame:
    """One receipt text per delivered or picked-up bill, keyed by order id.

    Item lines are gathered per order (a cart's lines, not a data-sized group)
    and sorted by line number before they are joined into the text."""
    item_text = F.format_string(
        "%s x%d @ Rs %s = Rs %s",
        F.col("productName"), F.col("qty"), F.col("price").cast("string"), F.col("subtotal").cast("string"),
    )
    items = lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("line_no", item_text.alias("text")))).alias("__items")
    )
    served = bills.filter(F.col("outcome").isin("delivery", "pickup"))
    heads = checked_headers.select("order_id", "name", "phone", "address", "billed_at")
    body = served.join(heads, "order_id").join(items, "order_id")
    text = F.concat(
        F.concat_ws(
            "\n",
            F.lit("Final Bill"),
            F.concat(F.lit("Customer: "), F.col("name")),
            F.concat(F.lit("Phone: "), F.col("phone")),
            F.concat(F.lit("Address: "), F.col("address")),
            F.concat(F.lit("Date: "), F.date_format("billed_at", "yyyy-MM-dd HH:mm:ss")),
            F.lit(""),
            F.lit("Items:"),
            F.array_join(F.transform("__items", lambda x: x["text"]), "\n"),
            F.concat(F.lit("Items total: Rs "), F.col("items_total").cast("string")),
            F.concat(F.lit("Delivery charge: Rs "), F.col("delivery_charge").cast("string")),
            F.concat(F.lit("TOTAL PAYABLE: Rs "), F.col("total_payable").cast("string")),
        ),
        F.lit("\n"),
    )
    name = F.concat(F.lit("receipt_"), F.date_format("billed_at", "yyyyMMdd_HHmmss"), F.lit(".txt"))
    return body.select("order_id", name.alias("receipt_name"), text.alias("receipt"))


def demand_vs_stock(allocated: DataFrame, products: DataFrame) -> DataFrame:
    """Per product with requests: demand, granted quantity, refusals and stock left."""
    granted = F.col("status") == GRANTED
    per = allocated.groupBy("productCode").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("qty").cast("bigint")).alias("requested_qty"),
        F.coalesce(F.sum(F.when(granted, F.col("qty").cast("bigint"))), F.lit(0)).cast("bigint").alias("granted_qty"),
        F.count_if(~granted).alias("refused"),
    )
    stock = products.select("productCode", F.col("quantityInStock").cast("int").alias("stock"))
    return per.join(stock, "productCode").withColumn(
        "stock_left", (F.col("stock") - F.col("granted_qty")).cast("bigint")
    )


def stock_after(allocated: DataFrame, products: DataFrame) -> DataFrame:
    """Every product's stock left after allocation (unrequested products keep all)."""
    granted = (
        allocated.filter(F.col("status") == GRANTED)
        .groupBy("productCode")
        .agg(F.sum(F.col("qty").cast("bigint")).alias("granted_qty"))
    )
    stock = products.select("productCode", F.col("quantityInStock").cast("int").alias("stock"))
    return stock.join(granted, "productCode", "left").select(
        "productCode", "stock",
        F.coalesce("granted_qty", F.lit(0)).cast("bigint").alias("granted_qty"),
        (F.col("stock") - F.coalesce("granted_qty", F.lit(0))).cast("bigint").alias("stock_left"),
    )


# ---------------------------------------------------------------- jobs over a table folder


def _inputs(spark: SparkSession, base_dir: str):
    spark = prepare(spark)
    requests = load(spark, base_dir, "cart_requests")
    headers = load(spark, base_dir, "delivery_orders")
    products = load(spark, base_dir, "products")
    return requests, headers, products


def _stages(spark: SparkSession, base_dir: str):
    requests, headers, products = _inputs(spark, base_dir)
    checked_requests = validate_requests(requests, products, keep=("requested_at",))
    checked_headers = validate_headers(headers)
    allocated = allocation(checked_requests, checked_headers, products)
    return requests, headers, products, checked_requests, checked_headers, allocated


def validate_cart_requests(
    spark: SparkSession, base_dir: str, out_root: str | None = None, database: str = "billing"
) -> DataFrame:
    """Every cart request with its rejection reason (NULL when valid); rejected
    requests are published to the quarantine table ``<database>.rejected_requests``."""
    requests, _, products = _inputs(spark, base_dir)
    checked = validate_requests(requests, products)
    root = out_root or shared_dir(spark, "validate_cart_requests")
    ensure_database(spark, database, f"{root}/{database}.db")
    publish(checked.filter(F.col("reason").isNotNull()), root, "rejected_requests", f"{database}.rejected_requests")
    return checked


def validate_delivery_customers(
    spark: SparkSession, base_dir: str, out_root: str | None = None, database: str = "billing"
) -> DataFrame:
    """Every order header with its rejection reason (NULL when valid); rejected
    headers are published to the quarantine table ``<database>.rejected_headers``."""
    _, headers, _ = _inputs(spark, base_dir)
    checked = validate_headers(headers)
    root = out_root or shared_dir(spark, "validate_delivery_customers")
    ensure_database(spark, database, f"{root}/{database}.db")
    publish(checked.filter(F.col("reason").isNotNull()), root, "rejected_headers", f"{database}.rejected_headers")
    return checked


def delivery_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery charge per accepted header."""
    _, headers, _ = _inputs(spark, base_dir)
    return charges(validate_headers(headers).filter(F.col("reason").isNull()))


def allocate_stock_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grant or refuse every valid request against shared stock."""
    return _stages(spark, base_dir)[5]


def cart_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Granted requests merged into priced cart lines."""
    *_, products, _, _, allocated = _stages(spark, base_dir)
    return cart_lines_of(allocated, products)


def bill_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """One bill per fulfilled or cancelled order."""
    _, _, products, checked_requests, checked_headers, allocated = _stages(spark, base_dir)
    return bills_of(cart_lines_of(allocated, products), checked_headers, checked_requests)


def render_receipts(
    spark: SparkSession, base_dir: str, out_root: str | None = None, database: str = "billing"
) -> DataFrame:
    """Receipt text per delivered or picked-up bill, stored as rows keyed by
    order id in ``<database>.receipts``.  Cart lines feed both the bills and the
    receipt text, so they are materialized once (granted lines are bounded by
    the total stock)."""
    _, _, products, checked_requests, checked_headers, allocated = _stages(spark, base_dir)
    lines = cut_lineage(cart_lines_of(allocated, products))
    receipts = receipts_of(bills_of(lines, checked_headers, checked_requests), lines, checked_headers)
    root = out_root or shared_dir(spark, "render_receipts")
    ensure_database(spark, database, f"{root}/{database}.db")
    publish(receipts, root, "receipts", f"{database}.receipts")
    return spark.table(f"{database}.receipts")


def item_demand_vs_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product demand, grants, refusals and stock left."""
    *_, products, _, _, allocated = _stages(spark, base_dir)
    return demand_vs_stock(allocated, products)


def billing_run(
    spark: SparkSession, base_dir: str, out_root: str | None = None, database: str = "billing"
) -> DataFrame:
    """Whole billing job over all input, writing every output.

    Publishes (as new versions, re-pointing the tables in ``database``):
    ``rejected_requests`` and ``rejected_headers`` with reasons, ``allocation``,
    ``cart_lines``, ``bills``, ``receipts`` keyed by order id and ``stock_left``
    per product.  The allocation is written once and every later output is
    read from it, so the sequential scan runs once.  Returns the bills.
    """
    spark = prepare(spark)
    root = out_root or shared_dir(spark, "billing_run")
    ensure_database(spark, database, f"{root}/{database}.db")
    requests, headers, products = _inputs(spark, base_dir)
    checked_requests = validate_requests(requests, products, keep=("requested_at",))
    checked_headers = validate_headers(headers)

    def table(name: str) -> str:
        return f"{database}.{name}"


    rejected = checked_requests.filter(F.col("reason").isNotNull()).drop("requested_at")
    publish(rejected, root, "rejected_requests", table("rejected_requests"))
    publish(checked_headers.filter(F.col("reason").isNotNull()), root, "rejected_headers", table("rejected_headers"))
    publish(checked_requests, root, "checked_requests", table("checked_requests"))
    publish(checked_headers, root, "checked_headers", table("checked_headers"))
    checked_requests = spark.table(table("checked_requests"))
    checked_headers = spark.table(table("checked_headers"))

    allocated = allocation(checked_requests, checked_headers, products)
    publish(allocated, root, "allocation", table("allocation"))
    allocated = spark.table(table("allocation"))

    publish(cart_lines_of(allocated, products), root, "cart_lines", table("cart_lines"))
    lines = spark.table(table("cart_lines"))
    publish(bills_of(lines, checked_headers, checked_requests), root, "bills", table("bills"))
    bills = spark.table(table("bills"))
    publish(receipts_of(bills, lines, checked_headers), root, "receipts", table("receipts"))
    publish(stock_after(allocated, products), root, "stock_left", table("stock_left"))
    return bills


# ---------------------------------------------------------------- reference SQL (DuckDB)

VALIDATE_CART_REQUESTS_SQL = """
WITH t AS (SELECT order_id, seq, trim(item_code, ' ') AS item_code, trim(qty, ' ') AS qt FROM cart_requests),
k AS (SELECT DISTINCT productCode FROM products)
SELECT t.order_id, t.seq, t.item_code,
  CASE WHEN regexp_full_match(qt, '[+-]?[0-9]+') THEN TRY_CAST(qt AS INTEGER) END AS qty,
  CASE WHEN t.item_code IS NULL OR t.item_code = '' THEN 'blank_item'
       WHEN k.productCode IS NULL THEN 'unknown_item'
       WHEN qt IS NULL OR qt = '' THEN 'blank_qty'
       WHEN NOT regexp_full_match(qt, '[+-]?[0-9]+') OR TRY_CAST(qt AS INTEGER) IS NULL THEN 'bad_qty'
       WHEN TRY_CAST(qt AS INTEGER) < 1 THEN 'qty_below_1' END AS reason
FROM t LEFT JOIN k ON t.item_code = k.productCode
"""

VALIDATE_DELIVERY_CUSTOMERS_SQL = """
WITH t AS (
  SELECT order_id, trim(name, ' ') AS name, trim(phone, ' ') AS phone, trim(address, ' ') AS address,
         trim(distance, ' ') AS dt, accepts_pickup, billed_at FROM delivery_orders),
p AS (SELECT *, CASE WHEN regexp_full_match(dt, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN TRY_CAST(dt AS DOUBLE) END AS d FROM t),
r AS (SELECT *, CASE WHEN name IS NULL OR name = '' THEN 'blank_name'
                     WHEN d IS NULL OR isnan(d) OR isinf(d) OR d < 0 THEN 'bad_distance' END AS reason FROM p)
SELECT order_id, name, phone, address, CASE WHEN reason IS NULL THEN d END AS distance_km,
       accepts_pickup, billed_at, reason
FROM r
"""

DELIVERY_CHARGE_SQL = f"""
SELECT order_id, distance_km,
  CAST(CASE WHEN distance_km <= 15 THEN 50 WHEN distance_km <= 30 THEN 100 END AS INTEGER) AS delivery_charge
FROM ({VALIDATE_DELIVERY_CUSTOMERS_SQL}) v WHERE reason IS NULL
"""

_ALLOCATION_CTES = f"""
vh AS ({VALIDATE_DELIVERY_CUSTOMERS_SQL}),
vr AS ({VALIDATE_CART_REQUESTS_SQL}),
ok AS (SELECT order_id FROM vh WHERE reason IS NULL AND (distance_km <= 30 OR COALESCE(accepts_pickup, false))),
req AS (
  SELECT vr.order_id, vr.seq, vr.item_code AS productCode, vr.qty,
         row_number() OVER (PARTITION BY vr.item_code ORDER BY c.requested_at, vr.order_id, vr.seq) AS rn
  FROM vr JOIN cart_requests c ON c.order_id = vr.order_id AND c.seq = vr.seq
  WHERE vr.reason IS NULL AND vr.order_id IN (SELECT order_id FROM ok)),
alloc(productCode, rn, remaining, order_id, seq, qty, status) AS (
  SELECT productCode, CAST(0 AS BIGINT), CAST(quantityInStock AS BIGINT), CAST(NULL AS BIGINT),
         CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR)
  FROM products
  UNION ALL
  SELECT r.productCode, r.rn,
         CASE WHEN a.remaining > 0 AND r.qty <= a.remaining THEN a.remaining - r.qty ELSE a.remaining END,
         r.order_id, r.seq, r.qty,
         CASE WHEN a.remaining <= 0 THEN 'out_of_stock' WHEN r.qty > a.remaining THEN 'too_few'
              ELSE 'granted' END
  FROM alloc a JOIN req r ON r.productCode = a.productCode AND r.rn = a.rn + 1),
allocation AS (
  SELECT order_id, seq, productCode, qty, status, remaining AS stock_left FROM alloc WHERE rn > 0),
g AS (
  SELECT order_id, productCode, CAST(SUM(qty) AS BIGINT) AS qty, MIN(seq) AS fs
  FROM allocation WHERE status = 'granted' GROUP BY 1, 2),
l AS (
  SELECT g.order_id, CAST(row_number() OVER (PARTITION BY g.order_id ORDER BY fs) AS INTEGER) AS line_no,
         g.productCode, p.productName, g.qty, p.MSRP AS price,
         CAST(CAST(g.qty AS DECIMAL(20,0)) * p.MSRP AS DECIMAL(31,2)) AS subtotal
  FROM g JOIN products p USING (productCode)),
lines AS (SELECT *, CAST(SUM(subtotal) OVER (PARTITION BY order_id) AS DECIMAL(38,2)) AS items_total FROM l),
bills AS (
  SELECT h.order_id,
         CASE WHEN h.distance_km <= 30 THEN 'delivery' ELSE 'pickup' END AS outcome,
         t.items_total,
         CAST(CASE WHEN h.distance_km <= 15 THEN 50 WHEN h.distance_km <= 30 THEN 100 ELSE 0 END AS INTEGER)
           AS delivery_charge,
         CAST(t.items_total + CASE WHEN h.distance_km <= 15 THEN 50 WHEN h.distance_km <= 30 THEN 100 ELSE 0 END
              AS DECIMAL(38,2)) AS total_payable
  FROM vh h JOIN ok USING (order_id)
  JOIN (SELECT order_id, CAST(SUM(subtotal) AS DECIMAL(38,2)) AS items_total FROM lines GROUP BY 1) t USING (order_id)
  UNION ALL
  SELECT h.order_id, 'cancelled', CAST(NULL AS DECIMAL(38,2)), CAST(NULL AS INTEGER), CAST(NULL AS DECIMAL(38,2))
  FROM vh h
  WHERE h.reason IS NULL AND h.order_id NOT IN (SELECT order_id FROM ok)
    AND h.order_id IN (SELECT order_id FROM vr WHERE reason IS NULL))
"""

ALLOCATE_STOCK_SQL = f"WITH RECURSIVE {_ALLOCATION_CTES} SELECT * FROM allocation"

CART_LINES_SQL = f"WITH RECURSIVE {_ALLOCATION_CTES} SELECT * FROM lines"

BILL_ORDERS_SQL = f"WITH RECURSIVE {_ALLOCATION_CTES} SELECT * FROM bills"

BILLING_RUN_SQL = BILL_ORDERS_SQL

ITEM_DEMAND_VS_STOCK_SQL = f"""
WITH RECURSIVE {_ALLOCATION_CTES}
SELECT a.productCode, COUNT(*) AS requests, CAST(SUM(a.qty) AS BIGINT) AS requested_qty,
  CAST(COALESCE(SUM(a.qty) FILTER (WHERE a.status = 'granted'), 0) AS BIGINT) AS granted_qty,
  COUNT(*) FILTER (WHERE a.status <> 'granted') AS refused,
  CAST(p.quantityInStock AS INTEGER) AS stock,
  CAST(p.quantityInStock - COALESCE(SUM(a.qty) FILTER (WHERE a.status = 'granted'), 0) AS BIGINT) AS stock_left
FROM allocation a JOIN products p USING (productCode)
GROUP BY a.productCode, p.quantityInStock
"""

RENDER_RECEIPTS_SQL = f"""
WITH RECURSIVE {_ALLOCATION_CTES},
items AS (
  SELECT order_id, string_agg(productName || ' x' || CAST(qty AS VARCHAR) || ' @ Rs ' || CAST(price AS VARCHAR)
                              || ' = Rs ' || CAST(subtotal AS VARCHAR), chr(10) ORDER BY line_no) AS txt
  FROM lines GROUP BY order_id)
SELECT b.order_id, 'receipt_' || strftime(h.billed_at, '%Y%m%d_%H%M%S') || '.txt' AS receipt_name,
  'Final Bill' || chr(10) || 'Customer: ' || h.name || chr(10) || 'Phone: ' || h.phone || chr(10)
  || 'Address: ' || h.address || chr(10) || 'Date: ' || strftime(h.billed_at, '%Y-%m-%d %H:%M:%S') || chr(10)
  || chr(10) || 'Items:' || chr(10) || i.txt || chr(10)
  || 'Items total: Rs ' || CAST(b.items_total AS VARCHAR) || chr(10)
  || 'Delivery charge: Rs ' || CAST(b.delivery_charge AS VARCHAR) || chr(10)
  || 'TOTAL PAYABLE: Rs ' || CAST(b.total_payable AS VARCHAR) || chr(10) AS receipt
FROM bills b JOIN vh h USING (order_id) JOIN items i USING (order_id)
WHERE b.outcome IN ('delivery', 'pickup')
"""
