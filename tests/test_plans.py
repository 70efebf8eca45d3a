"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import pytest

from lakeprep.plans import accounts, football, orders, sales, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_latest_version_is_limited_before_the_shuffle(spark, tables, capsys):
    p = plan(orders.clean_orders_from(spark, tables), capsys)
    assert p.count("WindowGroupLimit") >= 2


def test_match_scan_reads_only_kept_columns(spark, tables, capsys):
    p = plan(football.silver_match(spark, tables), capsys)
    read_schema = [line for line in p.splitlines() if "ReadSchema" in line][0]
    fields = read_schema.split("struct<", 1)[1].rstrip(">").split(",")
    assert len(fields) == len(football.SILVER_MATCH_COLUMNS)


def test_key_lookup_is_pushed_into_the_scan(spark, tables, capsys):
    p = plan(sales.lookup_account(spark, tables), capsys)
    assert "PushedFilters: [IsNotNull(customerNumber), EqualTo(customerNumber,1)]" in p


def test_aggregates_combine_map_side(spark, tables, capsys):
    for df in (words.approx_top_words(spark, tables), sales.top_sales_reps(spark, tables)):
        p = plan(df, capsys)
        assert "HashAggregate" in p and p.count("HashAggregate") >= 2


@pytest.mark.parametrize(
    "job",
    [
        orders.monthly_revenue, orders.quarantine_raw_orders, sales.rep_team_revenue, sales.key_violations,
        accounts.account_change_actions, football.silver_player_attributes, football.player_foot_changes,
        football.player_appearances, words.approx_distinct_words,
    ],
)
def test_no_python_and_no_pairwise_joins(spark, tables, capsys, job):
    p = plan(job(spark, tables), capsys)
    assert not any(n in p for n in PYTHON_NODES)
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
