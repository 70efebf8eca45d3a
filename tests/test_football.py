"""Silver layer, gap filling and player histories."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeprep.operators.ranges import row_ranges
from lakeprep.operators.windows import collapse_runs, collapse_runs_in_ranges, fill_gaps, fill_gaps_in_ranges, first_occurrences
from lakeprep.plans import football
from tests.oracle import assert_matches

FILL_SCHEMA = "k bigint, d int, i bigint, v bigint"


def _fill(spark, rows, chunk=None):
    df = spark.createDataFrame(rows, FILL_SCHEMA)
    out = fill_gaps(df, ["k"], ["d", "i"], ["v"], chunk=F.col(chunk) if chunk else None)
    return [r.v for r in out.orderBy("k", "d", "i").collect()]


def test_fill_cases(spark):
    assert _fill(spark, [(1, 1, 1, None), (1, 2, 2, 60), (1, 3, 3, None), (1, 4, 4, 70), (1, 5, 5, None)]) == [
        60, 60, 60, 70, 70
    ]
    assert _fill(spark, [(2, 1, 1, None), (2, 2, 2, None)]) == [None, None]
    # Two rows on one date: a non-NULL value never changes.
    assert _fill(spark, [(3, 1, 1, 5), (3, 2, 2, None), (3, 2, 3, 9)]) == [5, 5, 9]


def _brute_fill(rows):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        vals = [r[3] for r in rs]
        for pos, r in enumerate(rs):
            v = r[3]
            if v is None:
                earlier = [x for x in vals[:pos] if x is not None]
                later = [x for x in vals[pos + 1 :] if x is not None]
                v = earlier[-1] if earlier else (later[0] if later else None)
            out[(r[1], r[2])] = v
    return out


fill_rows = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 40), st.integers(0, 10**6), st.one_of(st.none(), st.integers(0, 9))),
    max_size=40,
    unique_by=lambda t: t[2],
)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=fill_rows)
def test_chunked_fill_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, FILL_SCHEMA)
    expected = _brute_fill(rows)
    for chunk in (None, (F.col("d") / 7).cast("int")):
        got = {(r.d, r.i): r.v for r in fill_gaps(df, ["k"], ["d", "i"], ["v"], chunk=chunk).collect()}
        assert got == expected
    refill = fill_gaps(fill_gaps(df, ["k"], ["d", "i"], ["v"]), ["k"], ["d", "i"], ["v"])
    assert {(r.d, r.i): r.v for r in refill.collect()} == expected


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=fill_rows)
def test_collapse_runs_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, FILL_SCHEMA)
    expected = set()
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for rs in by_key.values():
        rs.sort(key=lambda r: (r[1], r[2]))
        for pos, r in enumerate(rs):
            if pos == 0 or rs[pos - 1][3] != r[3]:
                expected.add(r[2])
    for chunk in (None, (F.col("d") / 5).cast("int")):
        got = {r.i for r in collapse_runs(df, ["k"], ["d", "i"], "v", chunk=chunk).collect()}
        assert got == expected


def test_runs_and_first_occurrences(spark):
    seq = [5, 5, 8, 6, 6, 6, 6, 9]
    df = spark.createDataFrame([(1, p, p, v) for p, v in enumerate(seq)], FILL_SCHEMA)
    assert [r.v for r in collapse_runs(df, ["k"], ["d", "i"], "v").orderBy("d").collect()] == [5, 8, 6, 9]
    assert [r.v for r in first_occurrences(df, ["k"], ["d", "i"], "v").orderBy("d").collect()] == [5, 8, 6, 9]
    df = spark.createDataFrame([(1, p, p, v) for p, v in enumerate([1, 2, 1])], FILL_SCHEMA)
    assert [r.v for r in collapse_runs(df, ["k"], ["d", "i"], "v").orderBy("d").collect()] == [1, 2, 1]
    assert [r.v for r in first_occurrences(df, ["k"], ["d", "i"], "v").orderBy("d").collect()] == [1, 2]


def test_epoch_dates_are_utc_calendar_days(spark):
    from lakeprep.functions import epoch_ms_to_date

    df = spark.createDataFrame([(0,), (-1,), (86_399_999,), (1_700_000_000_000,)], "ms bigint")
    got = [r[0] for r in df.select(epoch_ms_to_date("ms")).collect()]
    assert got == [dt.date(1970, 1, 1), dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(2023, 11, 14)]


def test_league_keeps_countries_without_leagues(spark):
    league = spark.createDataFrame([(1, 10, "A"), (2, 10, "B"), (3, 99, "lost")], "id bigint, country_id bigint, name string")
    country = spark.createDataFrame([(10, "X"), (20, "Y")], "id bigint, name string")
    got = sorted(map(tuple, football.silver_league_table(league, country).collect()), key=repr)
    assert got == sorted([(1, 10, "X", "A"), (2, 10, "X", "B"), (None, None, "Y", None)], key=repr)


def test_team_filters_denied_and_null_short_names(spark):
    team = spark.createDataFrame(
        [(1, 11, 111, "One", "LOD"), (2, 22, 222, "Two", "TWO"), (3, 33, 333, "Three", None)],
        "id bigint, team_api_id bigint, team_fifa_api_id bigint, team_long_name string, team_short_name string",
    )
    assert [tuple(r) for r in football.silver_team_table(team).collect()] == [(22, "Two", "TWO")]


@pytest.mark.parametrize(
    "name, sql",
    [
        ("silver_player", football.SILVER_PLAYER_SQL),
        ("silver_player_attributes", football.SILVER_PLAYER_ATTRIBUTES_SQL),
        ("player_attribute_gaps", football.PLAYER_ATTRIBUTE_GAPS_SQL),
        ("silver_match", football.SILVER_MATCH_SQL),
        ("latest_player_attributes", football.LATEST_PLAYER_ATTRIBUTES_SQL),
        ("player_foot_changes", football.PLAYER_FOOT_CHANGES_SQL),
        ("player_work_rate_first_seen", football.PLAYER_WORK_RATE_FIRST_SEEN_SQL),
        ("player_rating_progress", football.PLAYER_RATING_PROGRESS_SQL),
        ("league_table", football.LEAGUE_TABLE_SQL),
        ("home_advantage_by_league", football.HOME_ADVANTAGE_BY_LEAGUE_SQL),
        ("league_leaders", football.LEAGUE_LEADERS_SQL),
        ("player_appearances", football.PLAYER_APPEARANCES_SQL),
    ],
)
def test_matches_reference_sql(spark, tables, name, sql):
    assert_matches(getattr(football, name)(spark, tables), sql, tables)


def test_publish_silver_from_bronze_folders(spark, tables, scratch):
    bronze = f"{scratch}/bronze"
    for name, src in (("player", "players"), ("player_attributes", "player_attributes"), ("match", "matches"), ("team", "teams"), ("team_attributes", "team_attributes")):
        spark.read.parquet(f"{tables}/{src}.parquet").write.parquet(f"{bronze}/{name}")
    spark.createDataFrame([(1, 10, "L")], "id bigint, country_id bigint, name string").write.parquet(f"{bronze}/league")
    spark.createDataFrame([(10, "C"), (20, "D")], "id bigint, name string").write.parquet(f"{bronze}/country")
    out = dict(map(tuple, football.publish_silver(spark, bronze, "silver_test", f"{scratch}/silver.db").collect()))
    assert out["league"] == 2 and set(out) == {"league", "team", "team_attributes", "player", "player_attributes", "match"}
    filled = spark.table("silver_test.player_attributes")
    assert_matches(filled, football.SILVER_PLAYER_ATTRIBUTES_SQL, tables)
    assert spark.table("silver_test.player_attribute_gaps").count() == filled.filter(
        " OR ".join(f"{c} IS NULL" for c in football.MEASURES)
    ).count()


def test_ranges_split_a_player_with_one_busy_month(spark, many_ranges):
    """One entity has nearly all rows, all in one month; results equal the plain operators."""
    rows = [(1 if i % 9 else 2, 5, i, None if i % 4 else i // 50) for i in range(600)]
    df = spark.createDataFrame(rows, FILL_SCHEMA)
    assert row_ranges(df, ["k"], ["d", "i"]).filter("k = 1").select("__range").distinct().count() > 3
    assert {(r.i, r.v) for r in fill_gaps_in_ranges(df, ["k"], ["d", "i"], ["v"]).collect()} == {(i, v) for (_, i), v in _brute_fill(rows).items()}
    assert sorted(collapse_runs_in_ranges(df, ["k"], ["d", "i"], "v").collect()) == sorted(collapse_runs(df, ["k"], ["d", "i"], "v").collect())


def test_team_attributes_by_hand(spark):
    """Made-up playing styles: the key names change, the date is a UTC day, two columns go."""
    row = (7, 70, 700, 1_266_796_799_999, None, "Little", 55)
    schema = "id bigint, team_fifa_api_id bigint, team_api_id bigint, date bigint, buildUpPlayDribbling bigint, buildUpPlayDribblingClass string, defencePressure bigint"
    got = football.silver_team_attributes_table(spark.createDataFrame([row], schema)).first()
    assert got.asDict() == {
        "team_att_id": 7, "team_id": 700, "team_measured_date": dt.date(2010, 2, 21), "buildUpPlayDribblingClass": "Little", "defencePressure": 55,
    }
