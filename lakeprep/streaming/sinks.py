"""Batch-partitioned change logs written from ``foreachBatch``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
import re

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.errors import AnalysisException

BATCH = "batch_id"

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "double": DoubleType(),
    "date": DateType(),
}


def schema_of(spec: str) -> StructType:
    """Schema from ``"name type, ..."`` with simple or ``decimal(p,s)`` types;
    usable at import time (no session needed)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, kind = part.strip().split(None, 1)
        m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", kind)
        dtype = DecimalType(int(m.group(1)), int(m.group(2))) if m else _TYPES[kind]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id=<id>`` of ``path``.
    Replaying the same batch replaces that partition only."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All logged rows (with ``batch_id``); empty when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing) and "UNABLE_TO_INFER_SCHEMA" not in str(missing):
            raise
        return spark.createDataFrame([], StructType([*schema.fields, StructField(BATCH, LongType(), True)]))


def ensure_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store (state on local disk, changelog in the
    checkpoint) unless a provider is already configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
