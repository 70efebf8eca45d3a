"""Streaming word counts over arriving text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeprep.operators.text import to_lines, word_counts
from lakeprep.session import prepare
from lakeprep.streaming.sinks import ensure_state_store, read_log, schema_of, write_batch

COUNT_SCHEMA = schema_of("word string, count bigint")


def start_word_count(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint_dir: str,
    counts_dir: str,
    text_col: str = "text",
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the counting stream: running counts live in state and every batch
    logs the words whose count changed."""
    spark = prepare(spark)
    ensure_state_store(spark)
    docs = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )
    counts = word_counts(to_lines(docs.select(text_col), text_col))

    def record(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, counts_dir, batch_id)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(record)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_word_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Current counts: counts only grow, so each word's largest logged count."""
    log = read_log(spark, counts_dir, COUNT_SCHEMA)
    return log.groupBy("word").agg(F.max("count").alias("count"))


def run_word_count(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint_dir: str,
    counts_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Process everything that has landed, then return the current counts."""
    start_word_count(spark, source_dir, schema, checkpoint_dir, counts_dir, files_per_batch=files_per_batch).awaitTermination()
    return read_word_counts(spark, counts_dir)
