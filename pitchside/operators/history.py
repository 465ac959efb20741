"""Snapshot history of the main feed: kickoff moves, score corrections, change logs,
load quality and freshness.

Each match recurs in every response that covers it, so its rows are a short
time series ordered by (fetched_at, fetch_id). Windows are partitioned by
match id; a partition holds one match's snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.text import scoreline, strip_space
from pitchside.functions.timeparse import kickoff_instant, utc_wall_clock
from pitchside.sources.feed import KICKOFF_SQL_EXPR

_DAY_SECONDS = 24 * 3600


def kickoff_parse(feed: DataFrame) -> DataFrame:
    """Each distinct kickoff text and its zone-free UTC wall-clock time."""
    texts = feed.select("utc_date").distinct()
    return texts.select("utc_date", utc_wall_clock(kickoff_instant("utc_date")).alias("kickoff_utc"))


def _versioned(feed: DataFrame) -> DataFrame:
    return feed.select(
        F.col("id").alias("match_id"),
        "competition",
        "season",
        "fetch_id",
        "fetched_at",
        "status",
        kickoff_instant("utc_date").alias("kickoff"),
        F.col("score.full_time.home").alias("home_goals"),
        F.col("score.full_time.away").alias("away_goals"),
        F.col("score.winner").alias("winner"),
    )


def kickoff_changes(feed: DataFrame) -> DataFrame:
    """Matches whose announced kickoff instant changed between snapshots."""
    v = _versioned(feed)
    per = v.groupBy("match_id").agg(
        F.min(F.struct("fetched_at", "fetch_id", "kickoff")).alias("first"),
        F.max(F.struct("fetched_at", "fetch_id", "kickoff", "competition", "season")).alias("last"),
        F.count_distinct("kickoff").alias("distinct_kickoffs"),
        F.bool_or(F.col("status") == "POSTPONED").alias("was_postponed"),
    )
    return per.where(F.col("distinct_kickoffs") >= 2).select(
        "match_id",
        F.col("last.competition").alias("competition"),
        F.col("last.season").alias("season"),
        F.col("first.kickoff").alias("first_kickoff"),
        F.col("last.kickoff").alias("last_kickoff"),
        "distinct_kickoffs",
        "was_postponed",
    )


def score_corrections(feed: DataFrame) -> DataFrame:
    """Finished matches whose full-time score changed between snapshots."""
    v = (
        _versioned(feed)
        .where(
            (F.col("status") == "FINISHED") & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
        )
        .withColumn("score", scoreline("home_goals", "away_goals"))
    )
    order = Window.partitionBy("match_id").orderBy("fetched_at", "fetch_id")
    final = F.last("score").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    v = v.withColumn("is_final", F.col("score") == final)
    v = v.withColumn("after_other", F.min("is_final").over(order.rowsBetween(Window.unboundedPreceding, -1)) == F.lit(False))
    per = v.groupBy("match_id").agg(
        F.min(F.struct("fetched_at", "fetch_id", "score")).alias("first"),
        F.max(F.struct("fetched_at", "fetch_id", "score", "competition", "season")).alias("last"),
        F.count_distinct("score").alias("distinct_scores"),
        # The first time that the final score replaced another.
        F.min(F.when(F.col("is_final") & F.col("after_other"), F.col("fetched_at"))).alias("corrected_at"),
    )
    return per.where(F.col("distinct_scores") >= 2).select(
        "match_id",
        F.col("last.competition").alias("competition"),
        F.col("last.season").alias("season"),
        F.col("first.score").alias("first_score"),
        F.col("last.score").alias("final_score"),
        "distinct_scores",
        "corrected_at",
    )


def match_change_log(feed: DataFrame) -> DataFrame:
    """One row per change of a match's (status, kickoff, goals, winner) state."""
    state = ["status", "kickoff", "home_goals", "away_goals", "winner"]
    v = _versioned(feed).select("match_id", "fetch_id", "fetched_at", *state).distinct()
    order = Window.partitionBy("match_id").orderBy("fetched_at", "fetch_id")
    same = None
    for c in state:
        eq = F.lag(c).over(order).eqNullSafe(F.col(c))
        same = eq if same is None else (same & eq)
    flagged = v.withColumn("_emit", (F.row_number().over(order) == 1) | ~same)
    emitted = flagged.where(F.col("_emit"))
    return emitted.select(
        "match_id",
        F.row_number().over(order).alias("change_no"),
        "fetch_id",
        "fetched_at",
        *state,
    )


def feed_quality(feed: DataFrame) -> DataFrame:
    """Data-quality counts of the landed feed per competition and season."""
    lag = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    late = lag > F.lit(_DAY_SECONDS * 1_000_000)

    def padded(c: str):
        return F.col(c) != strip_space(c)

    finished = F.col("status") == "FINISHED"
    q = feed.groupBy("competition", "season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("matches"),
        # Rows equal in (fetch_id, id) are whole-row copies of one landed object.
        F.count_distinct("fetch_id", "id").alias("_distinct"),
        F.count_distinct(F.when(late, F.col("fetch_id"))).alias("late_files"),
        F.count_if(padded("home_team.short_name") | padded("away_team.short_name")).alias("padded_names"),
        F.count_if(F.col("matchday").isNull()).alias("null_matchday"),
        F.count_if(
            finished & (F.col("score.full_time.home").isNull() | F.col("score.full_time.away").isNull())
        ).alias("finished_no_goals"),
        F.count_if(finished & F.col("score.winner").isNull()).alias("finished_no_winner"),
    )
    return q.select(
        "competition",
        "season",
        "rows",
        "matches",
        (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
        "late_files",
        "padded_names",
        "null_matchday",
        "finished_no_goals",
        "finished_no_winner",
    )


def feed_freshness(feed: DataFrame) -> DataFrame:
    """How current and timely the landed feed is, per competition.

    A fetch is out of order when some fetch with a later fetched_at landed before it.
    Fetches are compared within their day, and with the earliest landing of all
    later days, so that no task holds a competition's whole history.
    """
    lag_us = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    fetches = feed.groupBy("competition", "fetch_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.min("landed_at").alias("landed_at"),
        F.max("landed_at").alias("last_landing"),
        F.max(lag_us).alias("lag_us"),
    )
    by_day = Window.partitionBy("competition").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    in_day = (
        Window.partitionBy("competition", "day")
        .orderBy(F.desc(F.unix_micros("fetched_at")))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    fetches = fetches.withColumn("day", F.to_date("fetched_at"))
    days = fetches.groupBy("competition", "day").agg(F.min("landed_at").alias("landed"))
    days = days.select("competition", "day", F.min("landed").over(by_day).alias("later_days"))
    earliest = F.least("later_days", F.min("landed_at").over(in_day))
    fetches = fetches.join(days, ["competition", "day"], "left").withColumn(
        "out_of_order", F.coalesce(earliest < F.col("landed_at"), F.lit(False))
    )
    return fetches.groupBy("competition").agg(
        F.max("fetched_at").alias("last_fetched_at"),
        F.max("last_landing").alias("last_landed_at"),
        F.count(F.lit(1)).alias("fetches"),
        F.floor(F.max("lag_us") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
        F.count_if(F.col("lag_us") > F.lit(_DAY_SECONDS * 1_000_000)).alias("late_fetches"),
        F.count_if("out_of_order").alias("out_of_order"),
    )


# Reference SQL (DuckDB, session zone UTC) of the feed-history jobs.

KICKOFF_PARSE_SQL = f"""
SELECT DISTINCT utc_date, {KICKOFF_SQL_EXPR} AS kickoff_utc FROM match_feed
"""

_VERSIONED = f"""
SELECT id AS match_id, competition, season, fetch_id, fetched_at, status,
       {KICKOFF_SQL_EXPR} AS kickoff, score.full_time.home AS home_goals,
       score.full_time.away AS away_goals, score.winner AS winner
FROM match_feed
"""

KICKOFF_CHANGES_SQL = f"""
WITH v AS ({_VERSIONED})
SELECT match_id, arg_max(competition, (fetched_at, fetch_id)) AS competition,
       arg_max(season, (fetched_at, fetch_id)) AS season,
       arg_min(kickoff, (fetched_at, fetch_id)) AS first_kickoff,
       arg_max(kickoff, (fetched_at, fetch_id)) AS last_kickoff,
       count(DISTINCT kickoff) AS distinct_kickoffs, bool_or(status = 'POSTPONED') AS was_postponed
FROM v GROUP BY match_id HAVING count(DISTINCT kickoff) >= 2
"""

SCORE_CORRECTIONS_SQL = f"""
WITH v AS (SELECT *, home_goals || '-' || away_goals AS score FROM ({_VERSIONED}) x
           WHERE status = 'FINISHED' AND home_goals IS NOT NULL AND away_goals IS NOT NULL),
f AS (SELECT *, score = last_value(score) OVER (PARTITION BY match_id ORDER BY fetched_at, fetch_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS is_final FROM v),
l AS (SELECT *, bool_or(NOT is_final) OVER (PARTITION BY match_id ORDER BY fetched_at, fetch_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_other FROM f)
SELECT match_id, arg_max(competition, (fetched_at, fetch_id)) AS competition,
       arg_max(season, (fetched_at, fetch_id)) AS season,
       arg_min(score, (fetched_at, fetch_id)) AS first_score,
       arg_max(score, (fetched_at, fetch_id)) AS final_score,
       count(DISTINCT score) AS distinct_scores,
       min(CASE WHEN is_final AND after_other THEN fetched_at END) AS corrected_at
FROM l GROUP BY match_id HAVING count(DISTINCT score) >= 2
"""

MATCH_CHANGE_LOG_SQL = f"""
WITH v AS (SELECT DISTINCT match_id, fetch_id, fetched_at, status, kickoff, home_goals, away_goals,
                  winner FROM ({_VERSIONED}) x),
l AS (SELECT *, row_number() OVER w AS rn,
             lag(status) OVER w IS NOT DISTINCT FROM status
             AND lag(kickoff) OVER w IS NOT DISTINCT FROM kickoff
             AND lag(home_goals) OVER w IS NOT DISTINCT FROM home_goals
             AND lag(away_goals) OVER w IS NOT DISTINCT FROM away_goals
             AND lag(winner) OVER w IS NOT DISTINCT FROM winner AS same
      FROM v WINDOW w AS (PARTITION BY match_id ORDER BY fetched_at, fetch_id)),
e AS (SELECT * FROM l WHERE rn = 1 OR NOT same)
SELECT match_id,
       row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, fetch_id) AS change_no,
       fetch_id, fetched_at, status, kickoff, home_goals, away_goals, winner
FROM e
"""

FEED_QUALITY_SQL = """
SELECT competition, season, count(*) AS rows, count(DISTINCT id) AS matches,
       count(*) - count(DISTINCT (fetch_id, id)) AS repeated_rows,
       count(DISTINCT CASE WHEN landed_at - fetched_at > INTERVAL 24 HOUR THEN fetch_id END)
         AS late_files,
       sum(CASE WHEN home_team.short_name <> trim(home_team.short_name)
                  OR away_team.short_name <> trim(away_team.short_name) THEN 1 ELSE 0 END)
         AS padded_names,
       sum(CASE WHEN matchday IS NULL THEN 1 ELSE 0 END) AS null_matchday,
       sum(CASE WHEN status = 'FINISHED' AND (score.full_time.home IS NULL
                  OR score.full_time.away IS NULL) THEN 1 ELSE 0 END) AS finished_no_goals,
       sum(CASE WHEN status = 'FINISHED' AND score.winner IS NULL THEN 1 ELSE 0 END)
         AS finished_no_winner
FROM match_feed GROUP BY ALL
"""

FEED_FRESHNESS_SQL = """
WITH f AS (SELECT competition, fetch_id, max(fetched_at) AS fetched_at, min(landed_at) AS landed_at
           FROM match_feed GROUP BY ALL),
o AS (SELECT a.competition, a.fetch_id FROM f a
      WHERE EXISTS (SELECT 1 FROM f b WHERE b.competition = a.competition
                    AND b.fetched_at > a.fetched_at AND b.landed_at < a.landed_at))
SELECT m.competition, max(fetched_at) AS last_fetched_at, max(landed_at) AS last_landed_at,
       count(DISTINCT fetch_id) AS fetches,
       max(floor(epoch_us(landed_at - fetched_at) / 1000000)) AS max_lag_seconds,
       count(DISTINCT CASE WHEN landed_at - fetched_at > INTERVAL 24 HOUR THEN fetch_id END)
         AS late_fetches,
       (SELECT count(*) FROM o WHERE o.competition = m.competition) AS out_of_order
FROM match_feed m GROUP BY m.competition
"""
