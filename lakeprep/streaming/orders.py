"""Streaming order cleaning and monthly revenue.

Raw export files are read with a fixed all-text schema and parsed and
validated exactly as in batch cleaning.  The winning version of an order
depends only on the rows, not on their arrival order, so late rows are handled
by keeping each order's best row so far in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeprep.functions import with_year_month
from lakeprep.plans.orders import EXACT_MONEY, RAW_COLUMNS, valid_orders
from lakeprep.session import prepare
from lakeprep.sources.files import READ_EXACT_CSV, all_text_schema
from lakeprep.streaming.sinks import BATCH, ensure_state_store, schema_of, write_batch
from lakeprep.streaming.tables import BUCKETS, KeyedTable, latest_batch

CLEAN_SCHEMA = schema_of(
    "order_id bigint, order_date date, order_customer_id bigint, order_status string, sum double"
)


def raw_order_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1, fmt: str = "parquet") -> DataFrame:
    """The landing folder as a stream of raw rows with a fixed text schema."""
    reader = (
        spark.readStream.schema(all_text_schema(RAW_COLUMNS))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
    )
    if fmt == "csv":
        return reader.options(**READ_EXACT_CSV, multiLine="true").csv(source_dir)
    return reader.format(fmt).load(source_dir)


def _rank(order_date: str = "order_date", amount: str = "sum") -> list:
    """Columns whose ascending struct order puts the winning version first:
    latest date, largest amount, smallest status, smallest customer (NULL first)."""
    return [
        (-F.unix_date(order_date)).alias("r_day"),
        (-F.col(amount)).alias("r_sum"),
        F.col("order_status").alias("r_status"),
        F.col("order_customer_id").alias("r_customer"),
    ]


def best_versions(valid: DataFrame) -> DataFrame:
    """One row per order id: the winning valid version (a map-side combined
    ``min`` over a struct led by the ranking columns)."""
    packed = F.min(F.struct(*_rank(), *[F.col(c).alias(f"v_{c}") for c in CLEAN_SCHEMA.fieldNames()]))
    best = valid.groupBy(F.col("order_id").alias("__key")).agg(packed.alias("__best"))
    return best.select(*[F.col(f"__best.v_{c}").alias(c) for c in CLEAN_SCHEMA.fieldNames()])


def start_clean_orders(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    table_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Start the cleaning stream: each batch upserts the orders whose best
    version changed into the table at ``table_dir``, which has one row per order
    in ``buckets`` by order id."""
    spark = prepare(spark)
    ensure_state_store(spark)
    best = best_versions(valid_orders(raw_order_stream(spark, source_dir, files_per_batch)))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        clean_orders_table(batch.sparkSession, table_dir, buckets).upsert(batch, batch_id, best_versions)
        batch.unpersist()

    writer = best.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def clean_orders_table(spark: SparkSession, table_dir: str, buckets: int = BUCKETS) -> KeyedTable:
    """The stored clean orders, one row for each order id."""
    return KeyedTable(spark, table_dir, CLEAN_SCHEMA, "order_id", buckets)


def read_clean_orders(spark: SparkSession, table_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """The current clean orders table, written with as many ``buckets``."""
    return with_year_month(clean_orders_table(spark, table_dir, buckets).current(), "order_date", "order")


def run_clean_orders(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Process everything that has landed, then return the current table."""
    start_clean_orders(spark, source_dir, checkpoint_dir, table_dir, files_per_batch).awaitTermination()
    return read_clean_orders(spark, table_dir)


# ---------------------------------------------------------------- monthly revenue with retractions


# Revenue as an exact decimal; amounts too large for that are summed apart, and infinite ones
# are counted, as their sum could not be taken back.
TOTALS = ("revenue", "large", "infinite", "orders")


def monthly_deltas(changes: DataFrame) -> DataFrame:
    """Signed changes of each month's totals."""
    exact, amount = F.col("sum").try_cast(EXACT_MONEY), F.abs("sum")
    endless = amount == float("inf")
    dated = with_year_month(changes, "order_date", "order")
    return dated.groupBy("order_year", "order_month").agg(
        F.coalesce(F.sum(F.col("sign") * exact), F.lit(0)).cast("decimal(38,8)").alias("revenue"),
        F.coalesce(F.sum(F.when(exact.isNull() & ~endless, F.col("sign") * F.col("sum"))), F.lit(0.0)).alias("large"),
        F.coalesce(F.sum(F.when(endless, F.col("sign"))), F.lit(0)).cast("bigint").alias("infinite"),
        F.sum("sign").cast("bigint").alias("orders"),
    )


def start_monthly_revenue(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    summary_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Start the summary stream.

    The best version of each order is kept in state (as in the cleaning
    stream); a batch emits the orders whose best version changed.  Their
    previous versions come from the stored orders, of which only the touched
    buckets are read.  The new version adds to its month and the previous one
    is retracted from its month.  The totals of the batch before are the only
    others read, so a replayed batch computes the same result.
    """
    spark = prepare(spark)
    ensure_state_store(spark)
    best = best_versions(valid_orders(raw_order_stream(spark, source_dir, files_per_batch)))

    def record(batch: DataFrame, batch_id: int) -> None:
        batch, session = batch.persist(), batch.sparkSession
        stored = clean_orders_table(session, f"{summary_dir.rstrip('/')}/orders", buckets)
        touched = stored.buckets_of(batch)
        previous = stored.before(touched, batch_id).join(batch.select("order_id"), "order_id", "left_semi")
        signed = batch.withColumn("sign", F.lit(1)).unionByName(previous.withColumn("sign", F.lit(-1)))
        changes = monthly_deltas(signed).unionByName(monthly_totals(session, summary_dir, batch_id - 1))
        sums = [F.sum(name).cast(changes.schema[name].dataType).alias(name) for name in TOTALS]
        write_batch(changes.groupBy("order_year", "order_month").agg(*sums).coalesce(1), f"{summary_dir.rstrip('/')}/totals", batch_id)
        stored.upsert(batch, batch_id, best_versions, touched)
        batch.unpersist()

    writer = best.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(record)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


TOTALS_SCHEMA = schema_of("order_year int, order_month int, revenue decimal(38,8), large double, infinite bigint, orders bigint")


def monthly_totals(spark: SparkSession, summary_dir: str, batch_id: int) -> DataFrame:
    """Each month's totals after ``batch_id``, which must have run; none before the first."""
    if batch_id < 0:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.parquet(f"{summary_dir.rstrip('/')}/totals/{BATCH}={batch_id}")


def summary_of(totals: DataFrame) -> DataFrame:
    """Monthly summary from each month's totals."""
    revenue = F.when(F.col("infinite") > 0, F.lit(float("inf"))).otherwise(F.col("revenue").cast("double") + F.col("large"))
    return totals.filter("orders > 0").select(
        "order_year", "order_month", revenue.alias("total_revenue"), (revenue / F.col("orders")).alias("avg_order_value"), F.col("orders").alias("total_orders")
    )


def read_monthly_revenue(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The monthly summary as the latest batch left it."""
    return summary_of(monthly_totals(spark, summary_dir, latest_batch(spark, f"{summary_dir.rstrip('/')}/totals")))


def run_monthly_revenue(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, summary_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Process everything that has landed, then return the current summary."""
    start_monthly_revenue(spark, source_dir, checkpoint_dir, summary_dir, files_per_batch).awaitTermination()
    return read_monthly_revenue(spark, summary_dir)
