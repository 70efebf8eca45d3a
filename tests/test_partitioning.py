"""Results do not depend on how the input or the shuffles are partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeprep.plans import billing, football, orders


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _under_partitionings(spark, build):
    results = []
    for shuffle_parts, input_parts in ((1, 1), (13, 7)):
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_parts))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            results.append(_bag(build(input_parts)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return results


def test_cleaning_is_partition_independent(spark, tables):
    raw = spark.read.parquet(f"{tables}/raw_orders.parquet")
    a, b = _under_partitionings(spark, lambda n: orders.monthly_summary(orders.clean_orders(raw.repartition(n))))
    assert a == b


def test_gap_fill_is_partition_independent(spark, tables):
    raw = spark.read.parquet(f"{tables}/player_attributes.parquet")
    a, b = _under_partitionings(
        spark, lambda n: football.silver_player_attributes_table(raw.repartition(n)).select("player_att_id", "overall_rating", "preferred_foot")
    )
    assert a == b


def test_allocation_is_partition_independent(spark, tables):
    requests = spark.read.parquet(f"{tables}/cart_requests.parquet")
    headers = spark.read.parquet(f"{tables}/delivery_orders.parquet")
    products = spark.read.parquet(f"{tables}/products.parquet")

    def build(n):
        checked = billing.validate_requests(requests.repartition(n), products, keep=("requested_at",))
        return billing.allocation(checked, billing.validate_headers(headers), products).filter(F.col("status") == "granted")

    a, b = _under_partitionings(spark, build)
    assert a == b
