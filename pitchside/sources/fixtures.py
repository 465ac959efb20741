"""The second fixture feed: one landed response per league-season request.

A response envelope claims a result count and may carry errors; a truncated
response delivers fewer fixtures than it claims. Fixtures are taken from the
newest complete response of their league and season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.rules import DEFAULT_RULES, Rules

FIXTURE_COLUMNS = [
    "fixture_id", "fetched_at", "date", "kickoff", "referee", "venue_name", "status_short",
    "league_id", "league_name", "country", "season", "round", "home_id", "home_name",
    "away_id", "away_name", "home_winner", "away_winner", "home_goals", "away_goals",
    "ht_home", "ht_away",
]

FIXTURES_DDL = (
    "results bigint, fetched_at timestamp, fixture_id bigint, date string, kickoff timestamp, "
    "referee string, venue_name string, status_short string, league_id bigint, league_name string, "
    "country string, season int, round string, home_id bigint, home_name string, away_id bigint, "
    "away_name string, home_winner boolean, away_winner boolean, home_goals int, away_goals int, "
    "ht_home int, ht_away int"
)


def _fixture_fields(r: str = "r") -> list:
    return [
        F.col(f"{r}.fixture.id").alias("fixture_id"),
        F.col(f"{r}.fixture.date").alias("date"),
        F.timestamp_seconds(F.col(f"{r}.fixture.timestamp")).alias("kickoff"),
        F.col(f"{r}.fixture.referee").alias("referee"),
        F.col(f"{r}.fixture.venue.name").alias("venue_name"),
        F.col(f"{r}.fixture.status.short").alias("status_short"),
        F.col(f"{r}.league.id").alias("league_id"),
        F.col(f"{r}.league.name").alias("league_name"),
        F.col(f"{r}.league.country").alias("country"),
        F.col(f"{r}.league.season").alias("season"),
        F.col(f"{r}.league.round").alias("round"),
        F.col(f"{r}.teams.home.id").alias("home_id"),
        F.col(f"{r}.teams.home.name").alias("home_name"),
        F.col(f"{r}.teams.away.id").alias("away_id"),
        F.col(f"{r}.teams.away.name").alias("away_name"),
        F.col(f"{r}.teams.home.winner").alias("home_winner"),
        F.col(f"{r}.teams.away.winner").alias("away_winner"),
        F.col(f"{r}.goals.home").alias("home_goals"),
        F.col(f"{r}.goals.away").alias("away_goals"),
        F.col(f"{r}.score.halftime.home").alias("ht_home"),
        F.col(f"{r}.score.halftime.away").alias("ht_away"),
    ]


def fixture_flatten(pages: DataFrame) -> DataFrame:
    """One row per fixture of every response, with the envelope's claimed count."""
    rows = pages.select("results", "fetched_at", F.explode("response").alias("r"))
    cols = _fixture_fields()
    return rows.select("results", "fetched_at", *cols).select(
        "results", "fetched_at", *[c for c in FIXTURE_COLUMNS if c != "fetched_at"]
    )


def envelope_verdict(pages: DataFrame) -> DataFrame:
    """Each response with its claimed and delivered counts and a verdict."""
    delivered = F.size("response").cast("long")
    has_errors = F.size("errors") > 0
    verdict = (
        F.when(has_errors, "error")
        .when(delivered < F.col("results"), "truncated")
        .when(delivered > F.col("results"), "surplus")
        .otherwise("ok")
    )
    return pages.select(
        "league_id",
        "season",
        "fetched_at",
        F.col("results").alias("claimed"),
        delivered.alias("delivered"),
        has_errors.alias("has_errors"),
        verdict.alias("verdict"),
    )


def set_aside(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into usable ones and those set aside with their verdict."""
    checked = envelope_verdict(pages)
    return checked.where(F.col("verdict") == "ok"), checked.where(F.col("verdict") != "ok")


def fixture_latest(pages: DataFrame) -> DataFrame:
    """Current state of every fixture from the newest usable response.

    One max over a struct led by (usable, fetched_at, delivered) per fixture id:
    usable responses win, then the newest, then the fuller one. It is a hash
    aggregate, reduced map-side before the shuffle by fixture id.
    """
    delivered = F.size("response")
    usable = (F.size("errors") == 0) & (delivered == F.col("results"))
    rows = pages.select(
        usable.alias("usable"), delivered.alias("delivered"), "fetched_at", F.explode("response").alias("r")
    )
    payload = [c for c in FIXTURE_COLUMNS if c not in ("fixture_id", "fetched_at")]
    flat = rows.select("usable", "fetched_at", "delivered", *_fixture_fields())
    best = flat.groupBy("fixture_id").agg(
        F.max(F.struct("usable", "fetched_at", "delivered", *payload)).alias("b")
    )
    return best.select(
        "fixture_id",
        F.col("b.fetched_at").alias("fetched_at"),
        *[F.col(f"b.{c}").alias(c) for c in payload],
    )


def fixture_standings(latest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """League tables of the second feed keyed by league, season and club id."""
    from pitchside.functions.results import points_of, result_from_goals
    from pitchside.operators.table import number_positions

    played = latest.where(
        (F.col("status_short") == "FT") & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    )
    sides = F.array(
        F.struct(
            F.col("home_id").alias("team_id"),
            F.col("home_name").alias("team_name"),
            F.col("home_goals").alias("gf"),
            F.col("away_goals").alias("ga"),
        ),
        F.struct(
            F.col("away_id").alias("team_id"),
            F.col("away_name").alias("team_name"),
            F.col("away_goals").alias("gf"),
            F.col("home_goals").alias("ga"),
        ),
    )
    rows = played.select("league_id", "season", "kickoff", "fixture_id", F.inline(sides))
    result = result_from_goals("gf", "ga")
    rows = rows.withColumn("result", result).withColumn("points", points_of(result, rules))
    t = rows.groupBy("league_id", "season", "team_id").agg(
        F.max(F.struct("kickoff", "fixture_id", "team_name")).alias("_name"),
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("result") == "W").alias("won"),
        F.count_if(F.col("result") == "D").alias("drawn"),
        F.count_if(F.col("result") == "L").alias("lost"),
        F.sum("gf").cast("long").alias("goals_for"),
        F.sum("ga").cast("long").alias("goals_against"),
        F.sum("points").cast("long").alias("points"),
    )
    t = t.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against")).withColumn(
        "team_name", F.col("_name.team_name")
    )
    t = number_positions(
        t, [F.desc("points"), F.desc("goal_diff"), F.asc("team_id")], keys=("league_id", "season")
    )
    return t.select(
        "league_id", "season", "team_id", "team_name", "played", "won", "drawn", "lost",
        "goals_for", "goals_against", "goal_diff", "points", "position",
    )


# Reference SQL (DuckDB) of the fixture jobs over the fixture_pages table.

_FIXTURE_FIELDS_SQL = """
  r.fixture.id AS fixture_id, r.fixture.date AS date, to_timestamp(r.fixture.timestamp) AS kickoff,
  r.fixture.referee AS referee, r.fixture.venue.name AS venue_name,
  r.fixture.status.short AS status_short, r.league.id AS league_id, r.league.name AS league_name,
  r.league.country AS country, r.league.season AS season, r.league.round AS round,
  r.teams.home.id AS home_id, r.teams.home.name AS home_name, r.teams.away.id AS away_id,
  r.teams.away.name AS away_name, r.teams.home.winner AS home_winner,
  r.teams.away.winner AS away_winner, r.goals.home AS home_goals, r.goals.away AS away_goals,
  r.score.halftime.home AS ht_home, r.score.halftime.away AS ht_away"""

FIXTURE_FLATTEN_SQL = f"""
SELECT results, fetched_at, {_FIXTURE_FIELDS_SQL}
FROM (SELECT results, fetched_at, unnest(response) AS r FROM fixture_pages) x
"""

FIXTURE_ENVELOPE_CHECK_SQL = """
SELECT league_id, season, fetched_at, results AS claimed, len(response) AS delivered,
       len(errors) > 0 AS has_errors,
       CASE WHEN len(errors) > 0 THEN 'error' WHEN len(response) < results THEN 'truncated'
            WHEN len(response) > results THEN 'surplus' ELSE 'ok' END AS verdict
FROM fixture_pages
"""

FIXTURE_LATEST_SQL = f"""
WITH x AS (SELECT len(errors) = 0 AND len(response) = results AS usable, len(response) AS delivered,
                  fetched_at, unnest(response) AS r FROM fixture_pages),
f AS (SELECT usable, delivered, fetched_at, {_FIXTURE_FIELDS_SQL} FROM x),
o AS (SELECT *, row_number() OVER (PARTITION BY fixture_id
                ORDER BY usable DESC, fetched_at DESC, delivered DESC) AS rn FROM f)
SELECT * EXCLUDE (usable, delivered, rn) FROM o WHERE rn = 1
"""

FIXTURE_STANDINGS_SQL = f"""
WITH l AS (SELECT * FROM ({FIXTURE_LATEST_SQL}) y
           WHERE status_short = 'FT' AND home_goals IS NOT NULL AND away_goals IS NOT NULL),
t AS (SELECT league_id, season, kickoff, fixture_id, home_id AS team_id, home_name AS team_name,
             home_goals AS gf, away_goals AS ga FROM l
      UNION ALL
      SELECT league_id, season, kickoff, fixture_id, away_id, away_name, away_goals, home_goals FROM l),
a AS (SELECT league_id, season, team_id, arg_max(team_name, (kickoff, fixture_id)) AS team_name,
             count(*) AS played, sum(CASE WHEN gf > ga THEN 1 ELSE 0 END) AS won,
             sum(CASE WHEN gf = ga THEN 1 ELSE 0 END) AS drawn,
             sum(CASE WHEN gf < ga THEN 1 ELSE 0 END) AS lost, sum(gf) AS goals_for,
             sum(ga) AS goals_against, sum(gf) - sum(ga) AS goal_diff,
             sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS points
      FROM t GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY league_id, season
          ORDER BY points DESC, goal_diff DESC, team_id) AS position
FROM a
"""


def read_fixture_json(spark, paths) -> DataFrame:
    """Read landed responses of the fixture feed (one JSON envelope per file).

    The envelope's `parameters` carry the league and season of the request;
    `response` keeps the declared fixture structure, so the result has the
    fixture_pages shape and every fixture job applies unchanged.
    """
    from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

    from pitchside.sources.tables import FIXTURE

    envelope = StructType(
        [
            StructField("get", StringType()),
            StructField(
                "parameters", StructType([StructField("league", StringType()), StructField("season", StringType())])
            ),
            StructField("errors", ArrayType(StringType())),
            StructField("results", LongType()),
            StructField("response", ArrayType(FIXTURE)),
            StructField("fetched_at", TimestampType()),
        ]
    )
    raw = spark.read.schema(envelope).option("multiLine", True).json(paths)
    return raw.select(
        F.col("parameters.league").try_cast("bigint").alias("league_id"),
        F.col("parameters.season").try_cast("int").alias("season"),
        F.coalesce(F.col("fetched_at"), F.col("_metadata.file_modification_time")).alias("fetched_at"),
        "get",
        F.coalesce(F.col("errors"), F.array().cast("array<string>")).alias("errors"),
        "results",
        F.coalesce(F.col("response"), F.array().cast(ArrayType(FIXTURE))).alias("response"),
    )
