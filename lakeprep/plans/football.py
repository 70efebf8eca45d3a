"""Football bronze-to-silver layer and match analytics.

Bronze tables are the source tables copied as they are (epoch-millisecond
dates, 115-column matches).  Silver tables rename keys, turn epoch
milliseconds into UTC calendar dates, drop unreliable columns and fill gaps in
each player's dated measurements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.functions import epoch_ms_to_date
from lakeprep.operators.filters import any_null
from lakeprep.operators.profile import profile_tables
from lakeprep.operators.windows import collapse_runs_in_ranges, fill_gaps_in_ranges, first_occurrences, first_row_by, last_row_by
from lakeprep.session import load, prepare, shared_dir
from lakeprep.sources.catalog import ensure_database, publish

# Team short names that were attached to the wrong clubs upstream.
DENIED_TEAM_SHORT_NAMES = ("LOD", "GOR", "MOP")

SIDES = ("home", "away")
LINEUP_SLOTS = [f"{side}_player_{i}" for side in SIDES for i in range(1, 12)]

# Source tables of the bronze layer, by the names of their files.
SOURCE_TABLES = ("players", "player_attributes", "matches", "teams", "team_attributes")

# Silver match columns: identifiers, result and the 22 lineup player ids.
SILVER_MATCH_COLUMNS = [
    "match_api_id", "country_id", "league_id", "season", "stage", "date",
    "home_team_api_id", "away_team_api_id", "home_team_goal", "away_team_goal",
    *LINEUP_SLOTS,
]

PLAYER_ATTRIBUTE_KEYS = ["id", "player_fifa_api_id", "player_api_id", "date"]


# ---------------------------------------------------------------- silver transforms


def silver_league_table(league: DataFrame, country: DataFrame) -> DataFrame:
    """Every country with each of its leagues (NULL league columns when it has
    none); leagues without a country are lost.  ``country_id`` comes from the
    league side, so it is NULL for a country without leagues."""
    joined = league.join(country, league["country_id"] == country["id"], "right")
    return joined.select(
        league["id"].alias("league_id"),
        league["country_id"].alias("country_id"),
        country["name"].alias("country_name"),
        league["name"].alias("league_name"),
    )


def silver_team_table(team: DataFrame, denied: tuple[str, ...] = DENIED_TEAM_SHORT_NAMES) -> DataFrame:
    """Teams without the denied short names (NULL short names drop too), keyed by
    ``team_api_id`` renamed ``team_id``."""
    kept = team.filter(~F.col("team_short_name").isin(*denied))
    return kept.select(F.col("team_api_id").alias("team_id"), "team_long_name", "team_short_name")


def silver_team_attributes_table(team_attributes: DataFrame) -> DataFrame:
    """Team attributes without the FIFA id and the sparse dribbling measure, keys
    renamed, epoch date as a calendar date."""
    out = team_attributes.drop("team_fifa_api_id", "buildUpPlayDribbling").withColumnsRenamed(
        {"id": "team_att_id", "team_api_id": "team_id"}
    )
    out = out.withColumn("date", epoch_ms_to_date("date")).withColumnRenamed("date", "team_measured_date")
    first = ["team_att_id", "team_id", "team_measured_date"]
    return out.select(*first, *[c for c in out.columns if c not in first])


def silver_player_table(players: DataFrame) -> DataFrame:
    """One id per player and the birthday as a UTC calendar date."""
    return players.select(
        F.col("player_api_id").alias("player_id"),
        "player_name",
        epoch_ms_to_date("birthday").alias("birthday"),
        "height",
        "weight",
    )


def measure_columns(player_attributes: DataFrame) -> list[str]:
    """The measured columns: every column that is not a key or the date."""
    return [c for c in player_attributes.columns if c not in PLAYER_ATTRIBUTE_KEYS]


def renamed_player_attributes(player_attributes: DataFrame) -> DataFrame:
    """Keys renamed, FIFA id dropped, date converted; measures untouched."""
    measures = measure_columns(player_attributes)
    return player_attributes.select(
        F.col("id").alias("player_att_id"),
        F.col("player_api_id").alias("player_id"),
        epoch_ms_to_date("date").alias("player_measured_date"),
        *measures,
    )


def silver_player_attributes_table(player_attributes: DataFrame) -> DataFrame:
    """Renamed measurements with every measure's gaps filled from the player's
    nearest earlier value, else nearest later value, in (date, id) order.

    Windows run over sampled ranges of rows, so a player with a huge history is
    spread over many tasks, even if most of it falls in one month.
    """
    renamed = renamed_player_attributes(player_attributes)
    return fill_gaps_in_ranges(
        renamed,
        keys=["player_id"],
        order=["player_measured_date", "player_att_id"],
        cols=measure_columns(player_attributes),
    )


def rows_missing_measures(silver_attributes: DataFrame, measures: list[str]) -> DataFrame:
    """Filled rows that still have a NULL measure (players with no value at all)."""
    return silver_attributes.filter(any_null(measures))


def silver_match_table(matches: DataFrame) -> DataFrame:
    """The 32 kept match columns; ``date`` stays in epoch milliseconds."""
    return matches.select(*SILVER_MATCH_COLUMNS)


# ---------------------------------------------------------------- player histories


def _dated(player_attributes: DataFrame) -> DataFrame:
    return player_attributes.select(
        F.col("player_api_id").alias("player_id"),
        F.col("id").alias("player_att_id"),
        epoch_ms_to_date("date").alias("player_measured_date"),
        *measure_columns(player_attributes),
    )


def latest_measurements(player_attributes: DataFrame) -> DataFrame:
    """Each player's last row in (date, id) order, as recorded (a map-side
    combined max over a struct, so a hot player is reduced in every task)."""
    order = ["player_measured_date", "player_att_id"]
    cols = ["player_att_id", "player_measured_date", "overall_rating", "potential", "preferred_foot"]
    return last_row_by(_dated(player_attributes), ["player_id"], order, cols)


def foot_changes(player_attributes: DataFrame) -> DataFrame:
    """Rows where a player's preferred foot differs from the row before (first row kept)."""
    dated = _dated(player_attributes).select("player_id", "player_att_id", "player_measured_date", "preferred_foot")
    return collapse_runs_in_ranges(
        dated,
        keys=["player_id"],
        order=["player_measured_date", "player_att_id"],
        col="preferred_foot",
    )


def work_rate_first_seen(player_attributes: DataFrame) -> DataFrame:
    """First row of each (player, attacking work rate) in (date, id) order."""
    dated = _dated(player_attributes)
    first = first_occurrences(
        dated, ["player_id"], ["player_measured_date", "player_att_id"], "attacking_work_rate"
    )
    return first.select("player_id", "attacking_work_rate", "player_att_id", "player_measured_date")


def rating_progress(player_attributes: DataFrame) -> DataFrame:
    """First and last non-NULL overall rating per player and the change."""
    rated = _dated(player_attributes).filter(F.col("overall_rating").isNotNull())
    order = ["player_measured_date", "player_att_id"]
    first = first_row_by(rated, ["player_id"], order, ["overall_rating"]).withColumnRenamed(
        "overall_rating", "first_rating"
    )
    packed = rated.groupBy("player_id").agg(
        F.max(F.struct(*order, "overall_rating")).alias("__last"), F.count(F.lit(1)).alias("rated_rows")
    )
    last = packed.select("player_id", F.col("__last.overall_rating").alias("last_rating"), "rated_rows")
    both = first.join(last, "player_id")
    return both.select(
        "player_id",
        "first_rating",
        "last_rating",
        (F.col("last_rating") - F.col("first_rating")).alias("rating_change"),
        "rated_rows",
    )


# ---------------------------------------------------------------- match analytics


def team_results(matches: DataFrame) -> DataFrame:
    """Each match as two rows, one per side: (league, season, team, for, against)."""
    sides = F.array(
        F.struct(F.col("home_team_api_id").alias("team_api_id"),
                 F.col("home_team_goal").alias("goals_for"), F.col("away_team_goal").alias("goals_against")),
        F.struct(F.col("away_team_api_id").alias("team_api_id"),
                 F.col("away_team_goal").alias("goals_for"), F.col("home_team_goal").alias("goals_against")),
    )
    return matches.select("league_id", "season", F.inline(sides))


def standings(matches: DataFrame) -> DataFrame:
    """Played, won, drawn, lost, goals and points per league, season and team."""
    r = team_results(matches)
    won = F.col("goals_for") > F.col("goals_against")
    drawn = F.col("goals_for") == F.col("goals_against")
    lost = F.col("goals_for") < F.col("goals_against")
    return r.groupBy("league_id", "season", "team_api_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(won).alias("won"),
        F.count_if(drawn).alias("drawn"),
        F.count_if(lost).alias("lost"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
        (F.count_if(won) * 3 + F.count_if(drawn)).cast("bigint").alias("points"),
    )


def leaders(table: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best teams per league and season: most points, then best goal
    difference, then most goals, then the smaller team id.  ``row_number <= k``
    is limited on both sides of the shuffle."""
    diff = F.col("goals_for") - F.col("goals_against")
    w = Window.partitionBy("league_id", "season").orderBy(
        F.col("points").desc(), diff.desc(), F.col("goals_for").desc(), F.col("team_api_id")
    )
    ranked = table.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= k)
    return ranked.select("league_id", "season", "position", "team_api_id", "points", diff.alias("goal_difference"))


def home_advantage(matches: DataFrame) -> DataFrame:
    """Share of home wins, draws and away wins per league and season."""
    home, away = F.col("home_team_goal"), F.col("away_team_goal")
    out = matches.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(home > away).alias("home_wins"),
        F.count_if(home == away).alias("draws"),
    )
    return out.select(
        "league_id",
        "season",
        "matches",
        "home_wins",
        "draws",
        (F.col("matches") - F.col("home_wins") - F.col("draws")).alias("away_wins"),
        (F.col("home_wins") / F.col("matches")).alias("home_win_share"),
    )


def appearances(matches: DataFrame) -> DataFrame:
    """Matches each listed player appears in, overall and per side.

    The 22 slots are unpivoted, de-duplicated per (match, player) and counted;
    both steps are aggregates that combine map-side."""
    slots = F.array(
        *[F.struct(F.col(s).alias("player_api_id"), F.lit(s.startswith("home")).alias("home")) for s in LINEUP_SLOTS]
    )
    listed = matches.select("match_api_id", F.inline(slots)).filter(F.col("player_api_id").isNotNull())
    per_match = listed.groupBy("match_api_id", "player_api_id").agg(
        F.max(F.col("home").cast("int")).alias("h"), F.max((~F.col("home")).cast("int")).alias("a")
    )
    return per_match.groupBy("player_api_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("h").cast("bigint").alias("home_matches"),
        F.sum("a").cast("bigint").alias("away_matches"),
    )


# ---------------------------------------------------------------- publishing


def read_bronze(spark: SparkSession, bronze_dir: str, table: str) -> DataFrame:
    """One bronze table: a Parquet folder named after it."""
    return spark.read.parquet(f"{bronze_dir.rstrip('/')}/{table}")


def publish_silver(
    spark: SparkSession, bronze_dir: str, database: str = "silver", location: str | None = None
) -> DataFrame:
    """Read bronze Parquet, build the silver tables and publish them.

    Creates ``database`` at ``location`` if absent and replaces its six tables
    (the country table is not published).  A missing bronze table fails the job
    before anything is published.  Rows still missing measures after the fill are
    published as ``player_attribute_gaps``.  Returns (table_name, row_count).
    """
    spark = prepare(spark)
    location = location or shared_dir(spark, "publish_silver", f"{database}.db")
    ensure_database(spark, database, location)

    def bronze(table: str) -> DataFrame:
        return read_bronze(spark, bronze_dir, table)

    raw_attributes = bronze("player_attributes")
    silver = {
        "league": silver_league_table(bronze("league"), bronze("country")),
        "team": silver_team_table(bronze("team")),
        "team_attributes": silver_team_attributes_table(bronze("team_attributes")),
        "player": silver_player_table(bronze("player")),
        "player_attributes": silver_player_attributes_table(raw_attributes),
        "match": silver_match_table(bronze("match")),
    }
    for name, df in silver.items():
        publish(df, location, name, table=f"{database}.{name}")
    gaps = rows_missing_measures(spark.table(f"{database}.player_attributes"), measure_columns(raw_attributes))
    publish(gaps, location, "player_attribute_gaps", table=f"{database}.player_attribute_gaps")
    counts = [
        spark.table(f"{database}.{name}").select(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for name in silver
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- jobs over a table folder


def silver_team(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver teams from the team source table."""
    return silver_team_table(load(prepare(spark), base_dir, "teams"))


def silver_team_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver playing styles of teams."""
    return silver_team_attributes_table(load(prepare(spark), base_dir, "team_attributes"))


def silver_player(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver players from the player source table."""
    return silver_player_table(load(prepare(spark), base_dir, "players"))


def silver_player_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver, gap-filled player measurements."""
    return silver_player_attributes_table(load(prepare(spark), base_dir, "player_attributes"))


def player_attribute_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled measurement rows that still miss a measure."""
    raw = load(prepare(spark), base_dir, "player_attributes")
    return rows_missing_measures(silver_player_attributes_table(raw), measure_columns(raw))


def silver_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver matches: 32 of the 115 columns."""
    return silver_match_table(load(prepare(spark), base_dir, "matches"))


def latest_player_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's most recent measurement row."""
    return latest_measurements(load(prepare(spark), base_dir, "player_attributes"))


def player_foot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows where a player's preferred foot changes."""
    return foot_changes(load(prepare(spark), base_dir, "player_attributes"))


def player_work_rate_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """First occurrence of each attacking work rate per player."""
    return work_rate_first_seen(load(prepare(spark), base_dir, "player_attributes"))


def player_rating_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last overall rating per player."""
    return rating_progress(load(prepare(spark), base_dir, "player_attributes"))


def league_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """League standings per season."""
    return standings(load(prepare(spark), base_dir, "matches"))


def league_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three teams per league and season."""
    return leaders(standings(load(prepare(spark), base_dir, "matches")))


def home_advantage_by_league(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home win, draw and away win shares per league and season."""
    return home_advantage(load(prepare(spark), base_dir, "matches"))


def player_appearances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match appearances per player."""
    return appearances(load(prepare(spark), base_dir, "matches"))


def profile_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, nulls and distinct values of every column of the source tables."""
    return profile_tables({name: load(prepare(spark), base_dir, name) for name in SOURCE_TABLES})


# ---------------------------------------------------------------- reference SQL (DuckDB)

# The 38 measures in source order (used only to write the reference SQL).
MEASURES = [
    "overall_rating", "potential", "preferred_foot", "attacking_work_rate", "defensive_work_rate",
    "crossing", "finishing", "heading_accuracy", "short_passing", "volleys", "dribbling", "curve",
    "free_kick_accuracy", "long_passing", "ball_control", "acceleration", "sprint_speed", "agility",
    "reactions", "balance", "shot_power", "jumping", "stamina", "strength", "long_shots", "aggression",
    "interceptions", "positioning", "vision", "penalties", "marking", "standing_tackle", "sliding_tackle",
    "gk_diving", "gk_handling", "gk_kicking", "gk_positioning", "gk_reflexes",
]

_DATED_SQL = """
SELECT id AS player_att_id, player_api_id AS player_id, CAST(epoch_ms(date) AS DATE) AS player_measured_date, *
FROM player_attributes
"""

_FILL = ",\n  ".join(
    f"""COALESCE({c},
    last_value({c} IGNORE NULLS) OVER (PARTITION BY player_id ORDER BY player_measured_date, player_att_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value({c} IGNORE NULLS) OVER (PARTITION BY player_id ORDER BY player_measured_date, player_att_id
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}"""
    for c in MEASURES
)

SILVER_PLAYER_ATTRIBUTES_SQL = f"""
SELECT player_att_id, player_id, player_measured_date,
  {_FILL}
FROM ({_DATED_SQL}) d
"""

PLAYER_ATTRIBUTE_GAPS_SQL = f"""
SELECT * FROM ({SILVER_PLAYER_ATTRIBUTES_SQL}) f
WHERE {' OR '.join(f'{c} IS NULL' for c in MEASURES)}
"""

SILVER_PLAYER_SQL = """
SELECT player_api_id AS player_id, player_name, CAST(epoch_ms(birthday) AS DATE) AS birthday, height, weight
FROM players
"""

SILVER_MATCH_SQL = f"SELECT {', '.join(SILVER_MATCH_COLUMNS)} FROM matches"

LATEST_PLAYER_ATTRIBUTES_SQL = f"""
SELECT player_id, player_att_id, player_measured_date, overall_rating, potential, preferred_foot
FROM ({_DATED_SQL}) d
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY player_measured_date DESC, player_att_id DESC) = 1
"""

PLAYER_FOOT_CHANGES_SQL = f"""
SELECT player_id, player_att_id, player_measured_date, preferred_foot
FROM (
  SELECT *, row_number() OVER w AS pos, lag(preferred_foot) OVER w AS prev
  FROM ({_DATED_SQL}) d
  WINDOW w AS (PARTITION BY player_id ORDER BY player_measured_date, player_att_id)) x
WHERE pos = 1 OR preferred_foot IS DISTINCT FROM prev
"""

PLAYER_WORK_RATE_FIRST_SEEN_SQL = f"""
SELECT player_id, attacking_work_rate, player_att_id, player_measured_date
FROM ({_DATED_SQL}) d
QUALIFY row_number() OVER (PARTITION BY player_id, attacking_work_rate
                           ORDER BY player_measured_date, player_att_id) = 1
"""

PLAYER_RATING_PROGRESS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY player_measured_date, player_att_id) AS fa,
            row_number() OVER (PARTITION BY player_id ORDER BY player_measured_date DESC, player_att_id DESC) AS la,
            count(*) OVER (PARTITION BY player_id) AS n
  FROM ({_DATED_SQL}) d WHERE overall_rating IS NOT NULL)
SELECT f.player_id, f.overall_rating AS first_rating, l.overall_rating AS last_rating,
       l.overall_rating - f.overall_rating AS rating_change, f.n AS rated_rows
FROM r f JOIN r l ON f.player_id = l.player_id AND f.fa = 1 AND l.la = 1
"""

LEAGUE_TABLE_SQL = """
WITH s AS (
  SELECT league_id, season, home_team_api_id AS team_api_id, home_team_goal AS gf, away_team_goal AS ga FROM matches
  UNION ALL
  SELECT league_id, season, away_team_api_id, away_team_goal, home_team_goal FROM matches)
SELECT league_id, season, team_api_id, COUNT(*) AS played,
  COUNT(*) FILTER (WHERE gf > ga) AS won, COUNT(*) FILTER (WHERE gf = ga) AS drawn,
  COUNT(*) FILTER (WHERE gf < ga) AS lost, CAST(SUM(gf) AS BIGINT) AS goals_for,
  CAST(SUM(ga) AS BIGINT) AS goals_against,
  CAST(3 * COUNT(*) FILTER (WHERE gf > ga) + COUNT(*) FILTER (WHERE gf = ga) AS BIGINT) AS points
FROM s GROUP BY 1, 2, 3
"""

LEAGUE_LEADERS_SQL = f"""
SELECT league_id, season, CAST(position AS INTEGER) AS position, team_api_id, points,
       goals_for - goals_against AS goal_difference
FROM (
  SELECT *, row_number() OVER (PARTITION BY league_id, season
           ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team_api_id) AS position
  FROM ({LEAGUE_TABLE_SQL}) t) r
WHERE position <= 3
"""

HOME_ADVANTAGE_BY_LEAGUE_SQL = """
SELECT league_id, season, COUNT(*) AS matches,
  COUNT(*) FILTER (WHERE home_team_goal > away_team_goal) AS home_wins,
  COUNT(*) FILTER (WHERE home_team_goal = away_team_goal) AS draws,
  COUNT(*) FILTER (WHERE NOT (home_team_goal >= away_team_goal)) AS away_wins,
  (COUNT(*) FILTER (WHERE home_team_goal > away_team_goal)) / COUNT(*) AS home_win_share
FROM matches GROUP BY 1, 2
"""

PLAYER_APPEARANCES_SQL = "WITH s AS (" + "\nUNION ALL\n".join(
    f"SELECT match_api_id, {s} AS player_api_id, {str(s.startswith('home')).upper()} AS home FROM matches"
    for s in LINEUP_SLOTS
) + """)
SELECT player_api_id, COUNT(DISTINCT match_api_id) AS matches,
  COUNT(DISTINCT match_api_id) FILTER (WHERE home) AS home_matches,
  COUNT(DISTINCT match_api_id) FILTER (WHERE NOT home) AS away_matches
FROM s WHERE player_api_id IS NOT NULL GROUP BY 1
"""
