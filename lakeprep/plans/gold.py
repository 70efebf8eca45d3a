"""Football gold layer: matches ready for analysis, their events, and forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions import epoch_ms_to_date
from lakeprep.operators.ranges import carry_forward
from lakeprep.operators.strengths import opponent_strengths
from lakeprep.operators.xml import xml_records
from lakeprep.plans.football import DENIED_TEAM_SHORT_NAMES, LINEUP_SLOTS, SIDES
from lakeprep.session import cut_lineage, load, prepare, shared_dir
from lakeprep.sources.catalog import ensure_database, publish

# Match columns with the events of one kind as XML, and where each event's figures are.
EVENT_KINDS = ("goal", "shoton", "shotoff", "foulcommit", "card", "cross", "corner", "possession")
EVENT_FIELDS = {
    "event_id": ("id", "bigint"), "elapsed": ("elapsed", "bigint"), "sortorder": ("sortorder", "bigint"),
    "player_id": ("player1", "bigint"), "team_id": ("team", "bigint"), "type": ("type", "string"),
}


def lineup_players(matches: DataFrame) -> DataFrame:
    """(id, day, home, player_id): each distinct player of either lineup of a match."""

    def listed(side: str) -> Column:
        players = F.array_distinct(F.array_compact(F.array(*[slot for slot in LINEUP_SLOTS if slot.startswith(side)])))
        return F.transform(players, lambda player: F.struct(F.lit(side == "home").alias("home"), player.alias("player_id")))

    return matches.select("id", epoch_ms_to_date("date").alias("day"), F.inline(F.concat(*map(listed, SIDES))))


def ratings_on_day(players: DataFrame, player_attributes: DataFrame) -> DataFrame:
    """``players`` with ``rating``: the player's latest overall rating on or before ``day``.

    Ratings and lineups form one stream for each player, ordered by day with ratings
    first, and the last rating is carried along it.  So no player's whole history meets
    all their matches, and a player with very many rows spreads over tasks.
    """
    rated = player_attributes.filter("overall_rating is not null").select(
        F.col("player_api_id").alias("player_id"), epoch_ms_to_date("date").alias("day"), F.lit(0).alias("kind"), "id", F.lit(None).cast("boolean").alias("home"), F.col("overall_rating").alias("rating")
    )
    played = players.select("player_id", "day", F.lit(1).alias("kind"), "id", "home", F.lit(None).cast("long").alias("rating"))
    known = carry_forward(rated.unionByName(played), ["player_id"], ["day", "kind", "id", "home"], "rating")
    return known.filter("kind = 1").select("id", "home", "player_id", "rating")


def gold_matches(matches: DataFrame, teams: DataFrame, player_attributes: DataFrame) -> DataFrame:
    """One row per match with team names and both lineups' ratings as known on match day."""
    rated = ratings_on_day(lineup_players(matches), player_attributes)
    figures = [
        figure for side, home in (("home", F.col("home")), ("away", ~F.col("home")))
        for figure in (F.count(F.when(home, F.col("rating"))).alias(f"{side}_rated"), F.avg(F.when(home, F.col("rating"))).alias(f"{side}_rating"))
    ]
    lineups = rated.groupBy("id").agg(*figures)
    names = teams.filter(~F.col("team_short_name").isin(*DENIED_TEAM_SHORT_NAMES)).groupBy("team_api_id").agg(F.min_by("team_long_name", "id").alias("name"))
    named = matches.select("id", "match_api_id", "league_id", "season", epoch_ms_to_date("date").alias("match_date"), "home_team_api_id", "away_team_api_id", "home_team_goal", "away_team_goal")
    for side in SIDES:
        named = named.join(names.select(F.col("team_api_id").alias(f"{side}_team_api_id"), F.col("name").alias(f"{side}_team")), f"{side}_team_api_id", "left")
    return named.join(lineups, "id", "left").select(
        "match_api_id", "league_id", "season", "match_date", "home_team", "away_team", "home_team_goal", "away_team_goal",
        F.coalesce("home_rated", F.lit(0)).cast("long").alias("home_rated"), "home_rating", F.coalesce("away_rated", F.lit(0)).cast("long").alias("away_rated"), "away_rating",
    )


def publish_gold_matches(spark: SparkSession, base_dir: str, out_root: str | None = None, database: str = "gold") -> DataFrame:
    """Build the gold matches and replace the catalog table ``matches`` of ``database``."""
    spark = prepare(spark)
    out_root = out_root or shared_dir(spark, "gold")
    ensure_database(spark, database, f"{out_root}/{database}.db")
    table = gold_matches(*(load(spark, base_dir, name) for name in ("matches", "teams", "player_attributes")))
    publish(table, out_root, "matches", f"{database}.matches")
    return spark.table(f"{database}.matches")


def match_events(matches: DataFrame) -> DataFrame:
    """One row per event of every match; texts that are not well-formed have no ``position``."""
    texts = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"`{kind}`").alias("xml")) for kind in EVENT_KINDS])
    return xml_records(matches.select("id", "match_api_id", F.inline(texts)).filter("xml is not null"), "xml", "value", EVENT_FIELDS)


def publish_match_events(spark: SparkSession, base_dir: str, out_root: str | None = None, database: str = "match_events") -> DataFrame:
    """Unpack the event texts of all matches and replace the catalog table ``events``.

    Matches and kinds of texts that are not well-formed go to ``unreadable_events``.
    """
    spark = prepare(spark)
    out_root = out_root or shared_dir(spark, "match_events")
    ensure_database(spark, database, f"{out_root}/{database}.db")
    found = cut_lineage(match_events(load(spark, base_dir, "matches")))
    publish(found.filter("position is null").select("id", "match_api_id", "kind"), out_root, "unreadable_events", f"{database}.unreadable_events")
    publish(found.filter("position is not null"), out_root, "events", f"{database}.events")
    return spark.table(f"{database}.events")


def forecasts(last: DataFrame, strengths: DataFrame, advantages: DataFrame) -> DataFrame:
    """Expected margins of matches; teams without a strength count as average ones."""
    known = last.join(advantages, "league_id", "left")
    for side in SIDES:
        team = strengths.select("league_id", F.col("team_api_id").alias(f"{side}_team_api_id"), F.col("strength").alias(f"__{side}"))
        known = known.join(team, ["league_id", f"{side}_team_api_id"], "left")
    home, away = (F.when(F.col("home_advantage").isNotNull(), F.coalesce(f"__{side}", F.lit(0.0))) for side in SIDES)
    return known.select(
        "match_api_id", "league_id", "home_team_api_id", "away_team_api_id",
        home.alias("home_strength"), away.alias("away_strength"), (F.col("home_advantage") + home - away).alias("expected_margin"),
    )


def forecast_matches(spark: SparkSession, base_dir: str, out_root: str | None = None, database: str = "forecasts") -> DataFrame:
    """Forecast the goal difference of each match of the last season.

    Strengths come from earlier seasons only.  They are saved as ``team_strengths`` and
    ``home_advantages`` in ``database``.
    """
    spark = prepare(spark)
    out_root = out_root or shared_dir(spark, "forecasts")
    ensure_database(spark, database, f"{out_root}/{database}.db")
    matches = load(spark, base_dir, "matches")
    last = matches.agg(F.max("season")).first()[0]
    earlier = matches.filter(F.col("season") < last).withColumn("__margin", F.col("home_team_goal") - F.col("away_team_goal"))
    learned = publish(opponent_strengths(earlier, "league_id", "home_team_api_id", "away_team_api_id", "__margin"), out_root, "learned")
    solved = spark.read.parquet(learned)
    publish(solved.filter("opponent is not null").withColumnRenamed("opponent", "team_api_id"), out_root, "team_strengths", f"{database}.team_strengths")
    publish(solved.filter("opponent is null").select("league_id", F.col("strength").alias("home_advantage")), out_root, "home_advantages", f"{database}.home_advantages")
    return forecasts(matches.filter(F.col("season") == last), spark.table(f"{database}.team_strengths"), spark.table(f"{database}.home_advantages"))


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _lineup_sql(side: str) -> str:
    """Rated players of one side and their mean rating, per match."""
    slots = ", ".join(slot for slot in LINEUP_SLOTS if slot.startswith(side))
    return f"""
  SELECT id, COUNT(overall_rating) AS rated, AVG(overall_rating) AS rating FROM (
    SELECT m.id, m.player, arg_max(a.overall_rating, (CAST(epoch_ms(a.date) AS DATE), a.id)) AS overall_rating
    FROM (SELECT DISTINCT id, CAST(epoch_ms(date) AS DATE) AS day, unnest([{slots}]) AS player FROM matches) m
    JOIN player_attributes a ON a.player_api_id = m.player AND CAST(epoch_ms(a.date) AS DATE) <= m.day AND a.overall_rating IS NOT NULL
    GROUP BY 1, 2)
  GROUP BY 1"""


GOLD_MATCHES_SQL = f"""
WITH t AS (
  SELECT team_api_id, arg_min(team_long_name, id) AS name FROM teams
  WHERE team_short_name NOT IN ('LOD', 'GOR', 'MOP') GROUP BY 1),
h AS ({_lineup_sql("home")}),
a AS ({_lineup_sql("away")})
SELECT match_api_id, league_id, season, CAST(epoch_ms(date) AS DATE) AS match_date, th.name AS home_team, ta.name AS away_team,
  home_team_goal, away_team_goal, COALESCE(h.rated, 0) AS home_rated, h.rating AS home_rating, COALESCE(a.rated, 0) AS away_rated, a.rating AS away_rating
FROM matches m
LEFT JOIN t th ON th.team_api_id = home_team_api_id LEFT JOIN t ta ON ta.team_api_id = away_team_api_id
LEFT JOIN h ON h.id = m.id LEFT JOIN a ON a.id = m.id
"""
