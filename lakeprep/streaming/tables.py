"""Tables that a stream keeps up to date, with one row per key.

Rows lie in buckets by key.  A batch rewrites the buckets that it touches into a folder of
its own and lists where every bucket's current rows are, so it reads neither the other
buckets nor older versions, and nothing is written over.  Running a batch again gives the
same folders and the same list.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeprep.streaming.sinks import BATCH, write_batch

BUCKETS = 16


class KeyedTable:
    """The rows of a stream's output by their bucket, below ``root``.

    A large table needs more ``buckets``, as a batch rewrites every bucket that it
    touches whole.  Their number can't change later: the table would not be found.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, buckets: int = BUCKETS) -> None:
        self.spark, self.root, self.schema, self.key, self.buckets = spark, f"{root.rstrip('/')}/buckets={buckets}", schema, key, buckets

    def places(self, batch_id: int) -> dict[int, int]:
        """For each bucket with rows, the batch that wrote its current ones, after ``batch_id``.

        Before the first batch there are none.  Any later list must exist: without it,
        the stream would go on as if it had seen nothing.
        """
        if batch_id < 0:
            return {}
        return dict(self.spark.read.parquet(f"{self.root}/places/{BATCH}={batch_id}").select("bucket", "written").collect())

    def rows(self, places: dict[int, int]) -> DataFrame:
        """The current rows of the buckets in ``places``."""
        if not places:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/rows/{BATCH}={batch}/bucket={bucket}" for bucket, batch in sorted(places.items())])

    def buckets_of(self, changed: DataFrame) -> set[int]:
        """The buckets that ``changed`` touches."""
        return {row[0] for row in changed.select(self._bucket()).distinct().collect()}

    def before(self, buckets: set[int], batch_id: int) -> DataFrame:
        """The rows of ``buckets`` as they were before ``batch_id``."""
        return self.rows({bucket: batch for bucket, batch in self.places(batch_id - 1).items() if bucket in buckets})

    def upsert(self, changed: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame], buckets: set[int] | None = None) -> None:
        """Merge changed rows with those of their buckets; ``merge`` leaves one row per key.

        ``buckets`` are those of ``changed``, if they are known already.
        """
        names, buckets = self.schema.fieldNames(), self.buckets_of(changed) if buckets is None else buckets
        merged = merge(self.before(buckets, batch_id).select(*names).unionByName(changed.select(*names)))
        dealt = merged.withColumns({"bucket": self._bucket(), BATCH: F.lit(batch_id).cast("bigint")})
        # Each bucket is written by one task, as one file.
        writer = dealt.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(BATCH, "bucket").parquet(f"{self.root}/rows")
        places = self.places(batch_id - 1) | dict.fromkeys(buckets, batch_id)
        write_batch(self.spark.createDataFrame(sorted(places.items()), "bucket int, written bigint").coalesce(1), f"{self.root}/places", batch_id)

    def current(self) -> DataFrame:
        """The table as the latest batch left it; empty if no batch has run."""
        return self.rows(self.places(latest_batch(self.spark, f"{self.root}/places")))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")


def latest_batch(spark: SparkSession, folder: str) -> int:
    """The highest batch written below ``folder``, or -1."""
    try:
        last = spark.read.parquet(folder).agg(F.max(BATCH)).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        last = None
    return -1 if last is None else last
