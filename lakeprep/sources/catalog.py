"""Catalog databases and tables.

Parquet catalog tables have no row-level DML, identity columns or enforced
keys, so replacing a table means writing a new location and re-pointing the
table at it.  Re-pointing drops only the catalog entry of an external table,
never data files.  It is not atomic for concurrent readers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeprep.session import new_run_id


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if it does not exist yet, optionally at ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}{where}")


def list_databases(spark: SparkSession) -> list[str]:
    """Names of the catalog's databases."""
    return [d.name for d in spark.catalog.listDatabases()]


def use_database(spark: SparkSession, name: str) -> None:
    """Make ``name`` the current database."""
    spark.catalog.setCurrentDatabase(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """``SELECT *`` from a catalog table."""
    return spark.table(name)


def point_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                options: Mapping[str, str] | None = None) -> None:
    """(Re)point catalog table ``name`` at the files under ``path``."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE {_quote(name)} USING {fmt}{opts} LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def publish(df: DataFrame, root: str, name: str, table: str | None = None,
            fmt: str = "parquet", options: Mapping[str, str] | None = None,
            partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version ``<root>/<name>/run=<id>`` and, when ``table``
    is given, point that catalog table at it.  Returns the version's path."""
    path = f"{root.rstrip('/')}/{name}/run={new_run_id()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    if table is not None:
        point_table(df.sparkSession, table, path, fmt, options)
    return path


def save_table(df: DataFrame, name: str) -> None:
    """Replace a managed catalog table with ``df``."""
    df.write.mode("overwrite").saveAsTable(name)


def create_table(spark: SparkSession, name: str, schema: StructType, replace: bool = False) -> None:
    """Create an empty typed Parquet table; with ``replace`` an existing one is dropped."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.catalog.createTable(name, source="parquet", schema=schema)


def append_rows(df: DataFrame, name: str) -> None:
    """Insert rows by column name, first casting each column to the table's type
    (text such as ``'12.50'`` becomes the declared decimal)."""
    target = df.sparkSession.table(name).schema
    aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    aligned.write.insertInto(name)


def preview(df: DataFrame, n: int = 20, cols: list[str] | None = None) -> None:
    """Print the first ``n`` rows untruncated and the schema."""
    view = df.select(*cols) if cols else df
    view.limit(n).show(n, truncate=False)
    view.printSchema()
