"""The main results feed: flattening landed match objects and deriving current matches.

A landed response repeats every match it covers with the state at fetch time,
so one match appears in many rows. The current state of a match is its row
with the greatest (fetched_at, fetch_id); landing time plays no part, so files
that land late or twice never overwrite a newer state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.text import strip_space
from pitchside.functions.timeparse import kickoff_instant

MATCH_COLUMNS = [
    "competition", "season", "match_id", "matchday", "kickoff", "status",
    "home_team", "away_team", "home_goals", "away_goals", "winner",
]

MATCHES_DDL = (
    "competition string, season int, match_id bigint, matchday int, kickoff timestamp, "
    "status string, home_team string, away_team string, home_goals int, away_goals int, "
    "winner string"
)


def flatten_feed(feed: DataFrame) -> DataFrame:
    """Every landed match object as flat typed columns, repeats kept."""
    return feed.select(
        "fetch_id",
        "fetched_at",
        "landed_at",
        "competition",
        "season",
        F.col("id").alias("match_id"),
        "utc_date",
        kickoff_instant("utc_date").alias("kickoff"),
        "status",
        "matchday",
        F.col("home_team.id").alias("home_id"),
        F.col("home_team.short_name").alias("home_name"),
        F.col("away_team.id").alias("away_id"),
        F.col("away_team.short_name").alias("away_name"),
        F.col("score.winner").alias("winner"),
        F.col("score.full_time.home").alias("home_goals"),
        F.col("score.full_time.away").alias("away_goals"),
        F.col("score.half_time.home").alias("ht_home_goals"),
        F.col("score.half_time.away").alias("ht_away_goals"),
    )


def raw_states(feed: DataFrame, *more: str) -> DataFrame:
    """The columns a match state needs, and those named in `more`, as landed (no parsing yet)."""
    return feed.select(
        "competition",
        "season",
        F.col("id").alias("match_id"),
        "matchday",
        "utc_date",
        "status",
        F.col("home_team.short_name").alias("home_name"),
        F.col("away_team.short_name").alias("away_name"),
        F.col("score.full_time.home").alias("home_goals"),
        F.col("score.full_time.away").alias("away_goals"),
        F.col("score.winner").alias("winner"),
        "fetched_at",
        "fetch_id",
        *more,
    )


def newest_by_version(
    df: DataFrame, key: str = "match_id", version=("fetched_at", "fetch_id"), keep_version: bool = False
) -> DataFrame:
    """The row with the greatest version per key.

    `max_by` is an ordinary aggregate with a partial step, so each task keeps
    only its newest row per key before the shuffle; a key seen in thousands of
    responses never gathers its rows in one place. Equal versions are identical
    rows, so the choice among them does not matter.
    """
    payload = [c for c in df.columns if c != key and (keep_version or c not in version)]
    newest = df.groupBy(key).agg(F.max_by(F.struct(*payload), F.struct(*version)).alias("_s"))
    return newest.select(key, *[F.col(f"_s.{c}").alias(c) for c in payload])


def shape_states(raw: DataFrame, keep: list[str]) -> DataFrame:
    """Raw states in canonical match shape, with the columns in `keep`."""
    return raw.select(
        "competition",
        "season",
        "match_id",
        "matchday",
        kickoff_instant("utc_date").alias("kickoff"),
        "status",
        strip_space("home_name").alias("home_team"),
        strip_space("away_name").alias("away_team"),
        "home_goals",
        "away_goals",
        "winner",
        *keep,
    )


def latest_feed_states(feed: DataFrame, keep_version: bool = False) -> DataFrame:
    """Newest state of every match in canonical match shape, names not yet aliased.

    Kickoff parsing and name cleaning run after the reduction, once per match
    instead of once per landed copy.
    """
    newest = newest_by_version(raw_states(feed), keep_version=True)
    return shape_states(newest, ["fetched_at", "fetch_id"] if keep_version else [])


def latest_state(states: DataFrame, keep_version: bool = False) -> DataFrame:
    """Reduce versioned canonical match rows to the newest per match_id."""
    newest = newest_by_version(states.select(*MATCH_COLUMNS, "fetched_at", "fetch_id"), keep_version=True)
    cols = MATCH_COLUMNS + (["fetched_at", "fetch_id"] if keep_version else [])
    return newest.select(*cols)


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """Distinct (name, alias) pairs of the alias list."""
    return aliases.select("name", "alias").distinct()


def apply_aliases(df: DataFrame, aliases: DataFrame, columns: list[str]) -> DataFrame:
    """Replace whole, exactly equal names in `columns` by their alias; others pass through."""
    lookup = alias_lookup(aliases)
    out = df
    for c in columns:
        m = lookup.select(F.col("name").alias(f"_n_{c}"), F.col("alias").alias(f"_a_{c}"))
        out = (
            out.join(m, out[c] == m[f"_n_{c}"], "left")
            .withColumn(c, F.coalesce(F.col(f"_a_{c}"), F.col(c)))
            .drop(f"_n_{c}", f"_a_{c}")
        )
    return out


def current_matches(feed: DataFrame, aliases: DataFrame, keep_version: bool = False) -> DataFrame:
    """Latest state of every match in canonical match shape, club names aliased."""
    latest = latest_feed_states(feed, keep_version=keep_version)
    cols = MATCH_COLUMNS + (["fetched_at", "fetch_id"] if keep_version else [])
    return apply_aliases(latest, aliases, ["home_team", "away_team"]).select(*cols)


def is_finished() -> Column:
    """Whether a match is finished: status FINISHED and both goals known."""
    return (F.col("status") == "FINISHED") & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()


def finished(matches: DataFrame) -> DataFrame:
    """The finished matches."""
    return matches.where(is_finished())


def club_names(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every distinct stripped club name of the feed and the name it is shown as."""
    names = feed.select(
        F.explode(F.array(strip_space("home_team.short_name"), strip_space("away_team.short_name"))).alias(
            "name"
        )
    ).distinct()
    lookup = alias_lookup(aliases)
    return names.join(lookup, "name", "left").select(
        "name", F.coalesce(F.col("alias"), F.col("name")).alias("shown")
    )


# Reference SQL (DuckDB, session zone UTC, tables registered as views under
# their names) stating what the jobs above return; tests compare against it.

KICKOFF_SQL_EXPR = """CASE
  WHEN regexp_matches(utc_date, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z$')
    THEN try_strptime(utc_date, '%Y-%m-%dT%H:%M:%SZ')
  WHEN regexp_matches(utc_date, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}[+-]\\d{2}:\\d{2}$')
    THEN CAST(try_strptime(utc_date, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC' AS TIMESTAMP)
  WHEN regexp_matches(utc_date, '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}$')
    THEN try_strptime(replace(utc_date, 'T', ' '), '%Y-%m-%d %H:%M:%S')
END"""

CURRENT_MATCHES_SQL = f"""
WITH s AS (
  SELECT competition, season, id AS match_id, matchday, {KICKOFF_SQL_EXPR} AS kickoff, status,
         trim(home_team.short_name) AS home_raw, trim(away_team.short_name) AS away_raw,
         score.full_time.home AS home_goals, score.full_time.away AS away_goals,
         score.winner AS winner,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM match_feed),
a AS (SELECT DISTINCT name, alias FROM club_aliases)
SELECT competition, season, match_id, matchday, kickoff, status,
       coalesce(ah.alias, home_raw) AS home_team, coalesce(aa.alias, away_raw) AS away_team,
       home_goals, away_goals, winner
FROM s LEFT JOIN a ah ON ah.name = s.home_raw LEFT JOIN a aa ON aa.name = s.away_raw
WHERE rn = 1
"""

FINISHED_MATCHES_SQL = f"""
SELECT * FROM ({CURRENT_MATCHES_SQL}) c
WHERE status = 'FINISHED' AND home_goals IS NOT NULL AND away_goals IS NOT NULL
"""

FEED_FLATTEN_SQL = f"""
SELECT fetch_id, fetched_at, landed_at, competition, season, id AS match_id, utc_date,
       {KICKOFF_SQL_EXPR} AS kickoff, status, matchday,
       home_team.id AS home_id, home_team.short_name AS home_name,
       away_team.id AS away_id, away_team.short_name AS away_name, score.winner AS winner,
       score.full_time.home AS home_goals, score.full_time.away AS away_goals,
       score.half_time.home AS ht_home_goals, score.half_time.away AS ht_away_goals
FROM match_feed
"""

ALIAS_CLUBS_SQL = """
WITH n AS (
  SELECT DISTINCT trim(home_team.short_name) AS name FROM match_feed
  UNION SELECT DISTINCT trim(away_team.short_name) FROM match_feed),
a AS (SELECT DISTINCT name, alias FROM club_aliases)
SELECT n.name, coalesce(a.alias, n.name) AS shown FROM n LEFT JOIN a ON a.name = n.name
"""


def _match_type() -> T.StructType:
    """A match object with the feed's own field names."""
    goals = "struct<home:int,away:int>"
    team = "struct<id:bigint,shortName:string>"
    return T.StructType.fromDDL(
        f"id bigint, utcDate string, status string, matchday int, homeTeam {team}, awayTeam {team}, "
        f"score struct<winner:string,fullTime:{goals},halfTime:{goals}>"
    )


def read_responses(spark: SparkSession, paths: list[str] | str, per_line: bool = True) -> DataFrame:
    """Landed JSON responses of the main feed, one in each line of a file or one in each file.

    Returns `file`, `landed` (the file's modification time), the `text`, the parsed
    `response` and, for those that can't be loaded, the `reason`. The schema is declared,
    so no inference pass runs. Blank lines are no responses.
    """
    response = T.StructType(
        [
            T.StructField("fetch_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("landed_at", T.TimestampType()),
            T.StructField("competition", T.StringType()),
            T.StructField("season", T.IntegerType()),
            T.StructField("matches", T.ArrayType(_match_type())),
            T.StructField("_corrupt_record", T.StringType()),
        ]
    )
    lines = spark.read.text(paths, wholetext=not per_line).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("landed"),
        F.regexp_replace("value", "^\ufeff", "").alias("text"),
    )
    parsed = lines.filter(F.trim("text") != "").withColumn("response", F.from_json("text", response))
    reason = (
        F.when(F.col("response").isNull() | F.col("response._corrupt_record").isNotNull(), "not a whole JSON response")
        .when(F.col("response.matches").isNull(), "no list of matches")
        .when(F.col("response.fetch_id").isNull() | F.col("response.fetched_at").isNull(), "no fetch id or time")
    )
    return parsed.withColumn("reason", reason)


def response_matches(responses: DataFrame, competition: str | None = None, season: int | None = None) -> DataFrame:
    """The match_feed rows of the responses that have no `reason` against them.

    A response that doesn't name its competition and season gets them from the landing
    path `.../competition=<code>/season=<year>/...`, and its file's time as `landed_at`.
    """
    path_competition = F.nullif(F.regexp_extract("file", r"competition=([^/]+)", 1), F.lit(""))
    path_season = F.regexp_extract("file", r"season=(\d+)", 1).try_cast("int")
    rows = responses.filter(F.col("reason").isNull()).select(
        "response.fetch_id",
        "response.fetched_at",
        F.coalesce("response.landed_at", "landed").alias("landed_at"),
        F.coalesce(F.lit(competition), "response.competition", path_competition).alias("competition"),
        F.coalesce(F.lit(season).cast("int"), "response.season", path_season).alias("season"),
        F.explode("response.matches").alias("m"),
    )

    def team(side: str) -> Column:
        return F.struct(F.col(f"m.{side}.id").alias("id"), F.col(f"m.{side}.shortName").alias("short_name"))

    score = F.struct(
        F.col("m.score.winner").alias("winner"),
        F.struct(F.col("m.score.fullTime.home").alias("home"), F.col("m.score.fullTime.away").alias("away")).alias("full_time"),
        F.struct(F.col("m.score.halfTime.home").alias("home"), F.col("m.score.halfTime.away").alias("away")).alias("half_time"),
    )
    return rows.select(
        "fetch_id",
        "fetched_at",
        "landed_at",
        "competition",
        "season",
        "m.id",
        F.col("m.utcDate").alias("utc_date"),
        "m.status",
        "m.matchday",
        team("homeTeam").alias("home_team"),
        team("awayTeam").alias("away_team"),
        score.alias("score"),
    )


def read_match_json(
    spark: SparkSession, paths: list[str] | str, competition: str | None = None, season: int | None = None, per_line: bool = True
) -> DataFrame:
    """The match_feed rows of all whole responses in landed JSON files; `read_responses` also shows the others."""
    return response_matches(read_responses(spark, paths, per_line), competition, season)
