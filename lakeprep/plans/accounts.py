"""Customer master maintenance: reconcile the master with today's full snapshot.

The snapshot is the complete current extract: keys missing from it were
deleted upstream, new keys are new customers, and matched keys carry the
current values (a NULL overwrites).  Snapshot keys are validated before
anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.operators.relational import unmatched
from lakeprep.operators.sync import assign_identity, change_actions, check_keys, delete_missing, sync_snapshot, upsert
from lakeprep.session import load, prepare, shared_dir
from lakeprep.sources.catalog import ensure_database, publish

KEY = ["customerNumber"]


def _master_and_snapshot(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    spark = prepare(spark)
    return load(spark, base_dir, "accounts"), load(spark, base_dir, "account_snapshot")


def upsert_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot merged into the master without deletes."""
    master, snapshot = _master_and_snapshot(spark, base_dir)
    return upsert(master, snapshot, KEY)


def delete_vanished_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master rows whose key is still in the snapshot, values unchanged."""
    master, snapshot = _master_and_snapshot(spark, base_dir)
    return delete_missing(master, snapshot, KEY)


def account_change_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """update / unchanged / insert / delete per customer key."""
    master, snapshot = _master_and_snapshot(spark, base_dir)
    return change_actions(master, snapshot, KEY)


def number_new_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identity numbers 1, 2, 3, ... for snapshot customers new to the master, in key order."""
    master, snapshot = _master_and_snapshot(spark, base_dir)
    new = unmatched(snapshot, master, KEY).select("customerNumber", "customerName")
    return assign_identity(new, "identity", ["customerNumber"])


def sync_account_master(
    spark: SparkSession, base_dir: str, out_root: str | None = None, database: str = "customer_master"
) -> DataFrame:
    """Bring the master in line with the snapshot and publish the new version.

    Fails before writing anything if a snapshot key is NULL or repeated.  The
    new master is published as a new version of ``<database>.accounts`` and the
    action counts (updates, inserts, deletes, unchanged) as
    ``<database>.sync_counts``.  Syncing again with the same snapshot gives the
    same master.  Returns the new master.
    """
    spark = prepare(spark)
    master, snapshot = _master_and_snapshot(spark, base_dir)
    check_keys(snapshot, KEY)
    new_master, actions = sync_snapshot(master, snapshot, KEY)
    root = out_root or shared_dir(spark, "sync_account_master")
    ensure_database(spark, database, f"{root}/{database}.db")
    publish(new_master, root, "accounts", table=f"{database}.accounts")
    counts = actions.groupBy("action").agg(F.count(F.lit(1)).alias("rows"))
    publish(counts, root, "sync_counts", table=f"{database}.sync_counts")
    return spark.table(f"{database}.accounts")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_OTHERS = [
    "customerName", "contactLastName", "contactFirstName", "phone", "addressLine1", "addressLine2",
    "city", "state", "postalCode", "country", "salesRepEmployeeNumber", "creditLimit",
]

UPSERT_ACCOUNTS_SQL = """
SELECT * FROM account_snapshot
UNION ALL
SELECT * FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM account_snapshot s WHERE s.customerNumber = a.customerNumber)
"""

DELETE_VANISHED_ACCOUNTS_SQL = """
SELECT * FROM accounts a
WHERE EXISTS (SELECT 1 FROM account_snapshot s WHERE s.customerNumber = a.customerNumber)
"""

SYNC_ACCOUNT_MASTER_SQL = "SELECT * FROM account_snapshot"

ACCOUNT_CHANGE_ACTIONS_SQL = f"""
SELECT COALESCE(a.customerNumber, s.customerNumber) AS customerNumber,
  CASE WHEN a.customerNumber IS NULL THEN 'insert'
       WHEN s.customerNumber IS NULL THEN 'delete'
       WHEN {' AND '.join(f'a.{c} IS NOT DISTINCT FROM s.{c}' for c in _OTHERS)} THEN 'unchanged'
       ELSE 'update' END AS action
FROM accounts a FULL OUTER JOIN account_snapshot s ON a.customerNumber = s.customerNumber
"""

NUMBER_NEW_ACCOUNTS_SQL = """
SELECT row_number() OVER (ORDER BY s.customerNumber) AS identity, s.customerNumber, s.customerName
FROM account_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.customerNumber = s.customerNumber)
"""
