"""Gold matches, forecasts and table profiles."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq

from lakeprep.operators.profile import profile_tables
from lakeprep.plans import football, gold
from tests.oracle import assert_matches

DAY_MS = 86_400_000
LINEUPS = ", ".join(f"{slot} bigint" for slot in football.LINEUP_SLOTS)
MATCHES = f"id bigint, match_api_id bigint, league_id bigint, season string, date bigint, home_team_api_id bigint, away_team_api_id bigint, home_team_goal bigint, away_team_goal bigint, {LINEUPS}"


def test_publish_gold_matches(spark, tables, scratch):
    result = gold.publish_gold_matches(spark, tables, scratch, "gold_test")
    assert_matches(result, gold.GOLD_MATCHES_SQL, tables)
    assert_matches(spark.table("gold_test.matches"), gold.GOLD_MATCHES_SQL, tables)


def test_ratings_as_known_on_match_day(spark, many_ranges):
    """Player 1 has most rows; some are rated twice a day, late in the day, or only later."""
    rng = random.Random(1)
    ratings = [(i, rng.choice([1, 1, 1, 2, 3, 4]), rng.randrange(60) * DAY_MS + rng.choice([0, DAY_MS - 1]), rng.choice([None, rng.randint(40, 99)])) for i in range(400)]
    ratings.append((999, 5, 100 * DAY_MS, 70))
    matches = []
    for i in range(60):
        lineup = [rng.choice([None, 1, 2, 3, 4, 5, 6]) for _ in football.LINEUP_SLOTS] if i % 5 else [None] * 22
        matches.append((i, 1000 + i, 1, "2010/2011", rng.randrange(60) * DAY_MS + 5, 10, 20, 1, 0, *lineup))
    teams = [(1, 10, "Right", "RIG"), (2, 10, "Later", "LAT"), (0, 10, "Wrong", "LOD"), (3, 20, "Wrong too", "MOP")]
    got = gold.gold_matches(
        spark.createDataFrame(matches, MATCHES), spark.createDataFrame(teams, "id bigint, team_api_id bigint, team_long_name string, team_short_name string"),
        spark.createDataFrame(ratings, "id bigint, player_api_id bigint, date bigint, overall_rating bigint"),
    ).collect()

    def side(players, day):
        known = []
        for player in set(players) - {None}:
            past = [(date // DAY_MS, i, rating) for i, who, date, rating in ratings if who == player and rating is not None and date // DAY_MS <= day]
            known += [max(past)[2]] if past else []
        return len(known), sum(known) / len(known) if known else None

    assert len(got) == len(matches)
    for row in got:
        match = matches[row["match_api_id"] - 1000]
        day = match[4] // DAY_MS
        assert row["match_date"] == dt.date(1970, 1, 1) + dt.timedelta(days=day)
        assert (row["home_team"], row["away_team"]) == ("Right", None)
        assert (row["home_rated"], row["home_rating"]) == side(match[9:20], day)
        assert (row["away_rated"], row["away_rating"]) == side(match[20:], day)


def test_match_events_by_hand(spark, scratch):
    """Made-up event texts, some of them broken."""
    texts = {
        "goal": "<goal><value><id> 7 </id><elapsed>-1</elapsed><elapsed>5</elapsed><player1>9.5</player1><team>99999999999999999999</team><type> A &amp; b </type></value><other/><value/></goal>",
        "card": "<card><value><id>1</id></value>", "corner": "<corner/>", "cross": "", "shoton": "<x><value><id>1</id></value><value><id>1</id><deep><id>2</id></deep></value></x>",
    }
    columns = ", ".join(f"`{kind}` string" for kind in gold.EVENT_KINDS)
    spark.createDataFrame([(1, 10, *map(texts.get, gold.EVENT_KINDS)), (2, 20, *[None] * 8)], f"id bigint, match_api_id bigint, {columns}").write.parquet(f"{scratch}/matches.parquet")
    events = gold.publish_match_events(spark, scratch, f"{scratch}/out", "events_test")
    assert events.columns == ["id", "match_api_id", "kind", "position", "event_id", "elapsed", "sortorder", "player_id", "team_id", "type"]
    assert sorted(map(tuple, events.collect())) == [
        (1, 10, "goal", 1, 7, -1, None, None, None, " A & b "), (1, 10, "goal", 2, None, None, None, None, None, None),
        (1, 10, "shoton", 1, 1, None, None, None, None, None), (1, 10, "shoton", 2, 1, None, None, None, None, None),
    ]
    assert sorted(map(tuple, spark.table("events_test.unreadable_events").collect())) == [(1, 10, "card"), (1, 10, "cross")]


def test_forecasts_equal_a_dense_solution(spark, scratch):
    """League 1 has earlier matches, also of teams that are gone; league 2 has none."""
    rng = random.Random(2)
    teams = range(1, 13)
    matches = [(1, rng.choice(["2008/2009", "2009/2010"]), *rng.sample(teams, 2), rng.randint(0, 5), rng.randint(0, 4)) for _ in range(90)]
    matches += [(1, "2010/2011", *rng.sample([*teams, 99], 2), 9, 0) for _ in range(20)] + [(2, "2010/2011", 1, 2, 1, 1)]
    rows = [(i, i, league, season, 0, home, away, *goals, *[None] * 22) for i, (league, season, home, away, *goals) in enumerate(matches)]
    spark.createDataFrame(rows, MATCHES).write.parquet(f"{scratch}/matches.parquet")
    got = gold.forecast_matches(spark, scratch, f"{scratch}/out", "forecast_test").collect()

    earlier = [m for m in matches if m[1] < "2010/2011"]
    errors = np.zeros((len(earlier) + 12, 13))
    for i, (_, _, home, away, *_) in enumerate(earlier):
        errors[i, [home - 1, away - 1, 12]] = 1, -1, 1
    errors[len(earlier) + np.arange(12), np.arange(12)] = 1
    solution = np.linalg.lstsq(errors, np.array([m[4] - m[5] for m in earlier] + [0] * 12), rcond=None)[0]
    strength = dict(zip(teams, solution, strict=False)) | {99: 0.0}
    assert len(got) == 21
    for row in got:
        if row["league_id"] == 2:
            assert row["home_strength"] is row["away_strength"] is row["expected_margin"] is None
        else:
            home, away = strength[row["home_team_api_id"]], strength[row["away_team_api_id"]]
            assert np.allclose([row["home_strength"], row["away_strength"], row["expected_margin"]], [home, away, solution[12] + home - away], atol=1e-9)
    assert spark.table("forecast_test.team_strengths").count() == 12
    assert abs(spark.table("forecast_test.home_advantages").first()["home_advantage"] - solution[12]) < 1e-9


def test_profile_counts_exact_values(spark):
    long = "é" * 70
    rows = [(1, "a", 0.0), (2, "A", -0.0), (3, "", math.nan), (4, None, math.nan), (5, "a ", None), (6, long, 0.1 + 0.2), (7, long, 0.3), (7, long + "x", None)]
    odd = spark.createDataFrame(rows, "id bigint, `t.name` string, d double")
    got = profile_tables({"one": odd, "none": odd.limit(0)}).collect()
    assert {tuple(row) for row in got} == {
        ("one", "id", 8, 0, 7), ("one", "t.name", 8, 1, 6), ("one", "d", 8, 2, 4), ("none", "id", 0, 0, 0), ("none", "t.name", 0, 0, 0), ("none", "d", 0, 0, 0),
    }


def test_profile_of_source_tables(spark, tables):
    expected = set()
    for table in football.SOURCE_TABLES:
        rows = pq.read_table(f"{tables}/{table}.parquet")
        expected |= {(table, name, len(rows), rows[name].null_count, len(pc.unique(rows[name].drop_null()))) for name in rows.column_names}
    assert {tuple(row) for row in football.profile_bronze(spark, tables).collect()} == expected
