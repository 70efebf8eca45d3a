"""Master/snapshot reconciliation and identity numbering."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeprep.operators.sync import assign_identity, change_actions, check_keys, delete_missing, sync_snapshot, upsert
from lakeprep.plans import accounts
from tests.oracle import assert_matches

SCHEMA = "customer_id bigint, customer_name string, phone string"
# Made-up master and snapshot rows.
MASTER = [(7, "Nord Bakery", "040-1"), (12, "Hill Tools", "040-2"), (15, "Quay Fish", "040-3")]
SNAPSHOT = [(7, "Nord Bakery", "040-1"), (15, "Quay Fish & Eel", "040-3"), (21, "Moss Books", None), (30, "Peak Bikes", "040-8")]


def test_merge_fixture(spark):
    m, s = spark.createDataFrame(MASTER, SCHEMA), spark.createDataFrame(SNAPSHOT, SCHEMA)
    assert sorted(r.customer_id for r in upsert(m, s, ["customer_id"]).collect()) == [7, 12, 15, 21, 30]
    assert sorted(tuple(r) for r in delete_missing(m, s, ["customer_id"]).collect()) == [MASTER[0], MASTER[2]]
    new, actions = sync_snapshot(m, s, ["customer_id"])
    assert sorted(map(tuple, new.collect())) == SNAPSHOT
    assert dict(map(tuple, actions.collect())) == {
        7: "unchanged", 12: "delete", 15: "update", 21: "insert", 30: "insert"
    }


def test_null_overwrites_and_bad_keys_fail(spark):
    m = spark.createDataFrame(MASTER, SCHEMA)
    s = spark.createDataFrame([(7, "Nord Bakery", None)], SCHEMA)
    assert upsert(m, s, ["customer_id"]).filter("customer_id = 7").first().phone is None
    assert dict(map(tuple, change_actions(m, s, ["customer_id"]).collect()))[7] == "update"
    for bad in ([(7, "a", "1"), (7, "b", "2")], [(None, "a", "1")]):
        with pytest.raises(ValueError):
            check_keys(spark.createDataFrame(bad, SCHEMA), ["customer_id"])
    empty = spark.createDataFrame([], SCHEMA)
    assert sync_snapshot(m, empty, ["customer_id"])[0].count() == 0


rows = st.lists(
    st.tuples(st.integers(0, 30), st.sampled_from(["a", "b", None]), st.sampled_from(["1", "2", None])),
    max_size=25,
    unique_by=lambda t: t[0],
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(master=rows, snapshot=rows)
def test_sync_laws(spark, master, snapshot):
    m, s = spark.createDataFrame(master, SCHEMA), spark.createDataFrame(snapshot, SCHEMA)
    once = upsert(m, s, ["customer_id"])
    twice = upsert(once, s, ["customer_id"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    new, _ = sync_snapshot(m, s, ["customer_id"])
    assert sorted(map(tuple, new.collect()), key=repr) == sorted(snapshot, key=repr)
    again, actions = sync_snapshot(new, s, ["customer_id"])
    assert all(a == "unchanged" for _, a in actions.collect())


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(keys=st.lists(st.integers(-10**6, 10**6), unique=True, max_size=60), parts=st.integers(1, 7))
def test_identity_is_gapless_in_key_order(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = sorted((r.k, r.identity) for r in assign_identity(df, "identity", ["k"], partitions=parts).collect())
    assert got == [(k, i + 1) for i, k in enumerate(sorted(keys))]


@pytest.mark.parametrize(
    "name, sql",
    [
        ("account_change_actions", accounts.ACCOUNT_CHANGE_ACTIONS_SQL),
        ("upsert_accounts", accounts.UPSERT_ACCOUNTS_SQL),
        ("delete_vanished_accounts", accounts.DELETE_VANISHED_ACCOUNTS_SQL),
        ("number_new_accounts", accounts.NUMBER_NEW_ACCOUNTS_SQL),
    ],
)
def test_matches_reference_sql(spark, tables, name, sql):
    assert_matches(getattr(accounts, name)(spark, tables), sql, tables)


def test_sync_job_publishes_snapshot_and_counts(spark, tables, scratch):
    new = accounts.sync_account_master(spark, tables, out_root=scratch, database="master_test")
    assert_matches(new, accounts.SYNC_ACCOUNT_MASTER_SQL, tables)
    counts = dict(map(tuple, spark.table("master_test.sync_counts").collect()))
    assert set(counts) <= {"update", "unchanged", "insert", "delete"}
    assert counts.get("insert", 0) + counts.get("update", 0) + counts.get("unchanged", 0) == new.count()
