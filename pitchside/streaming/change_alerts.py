"""Alerts on moved kickoffs and corrected scores, raised as the feed's files land.

The stream remembers the newest known kickoff and score of every match. Spark keeps
that state and the progress in the checkpoint, and the alerts' folder records which
batches are complete, so a restarted job delivers no alert twice and misses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitchside.functions.text import scoreline
from pitchside.functions.timeparse import kickoff_instant
from pitchside.sources.feed import KICKOFF_SQL_EXPR
from pitchside.streaming.feed_stream import feed_stream

# Matches with neighbouring ids share an entry of the state; this bounds its size.
MATCHES_TOGETHER = 256

_READING = "match_id bigint, fetch_id bigint, kind string, landed bigint, competition string, season int"
_FOUND = f"{_READING}, old string, new string"
_KNOWN = "match_ids array<bigint>, kinds array<string>, fetched array<bigint>, fetch_ids array<bigint>, values array<string>"
_ALERTS = (
    "match_id bigint, fetch_id bigint, kind string, landed_at timestamp, competition string, season int, "
    "old_kickoff timestamp, new_kickoff timestamp, old_score string, new_score string"
)


def readings(feed: DataFrame) -> DataFrame:
    """What each landed row says of its match: one row for its kickoff and one for its final score.

    A row gives a score only if the match is finished and both goals are known. Rows
    without ids, season or times can't be placed in order and say nothing.
    """
    goals = scoreline(F.col("score.full_time.home"), F.col("score.full_time.away"))
    said = F.create_map(
        F.lit("kickoff"), F.unix_micros(kickoff_instant("utc_date")).cast("string"),
        F.lit("score"), F.when(F.col("status") == "FINISHED", goals),
    )
    return (
        feed.dropna(subset=["id", "fetch_id", "fetched_at", "landed_at", "season"])
        .select(
            F.col("id").alias("match_id"), "fetch_id", F.unix_micros("landed_at").alias("landed"), "competition",
            "season", F.unix_micros("fetched_at").alias("fetched"), F.explode(said).alias("kind", "value"),
        )
        .where("value is not null")
    )


def _changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The alerts of one batch for matches with neighbouring ids, in the order in which their rows landed."""
    known = {}
    if state.exists:
        for match, kind, *newest in zip(*state.get, strict=True):
            known[match, kind] = tuple(newest)
    found = []
    rows = pd.concat(list(frames)).sort_values(["landed", "fetched", "fetch_id"])
    for row in rows.itertuples(index=False):
        old = known.get((row.match_id, row.kind))
        if old is not None and (row.fetched, row.fetch_id) <= old[:2]:
            continue
        if old is not None and row.value != old[2]:
            found.append(
                (row.match_id, row.fetch_id, row.kind, row.landed, row.competition, row.season, old[2], row.value)
            )
        known[row.match_id, row.kind] = (row.fetched, row.fetch_id, row.value)
    state.update(tuple(list(column) for column in zip(*((*k, *v) for k, v in known.items()), strict=True)))
    yield pd.DataFrame(found, columns=[field.split()[0] for field in _FOUND.split(", ")])


def change_alerts(feed: DataFrame) -> DataFrame:
    """The alerts of a feed stream whose files are read in the order in which they landed.

    A match's known value is that of its newest response so far that has one. A newer
    response with another value raises an alert; first values, repeated rows and late
    files with older states raise none.
    """
    said = readings(feed).withColumn("together", F.expr(f"match_id div {MATCHES_TOGETHER}"))
    found = said.groupBy("together").applyInPandasWithState(
        _changes, _FOUND, _KNOWN, "append", GroupStateTimeout.NoTimeout
    )
    moved, corrected = F.col("kind") == "kickoff", F.col("kind") == "score"
    return found.select(
        "match_id", "fetch_id", "kind", F.timestamp_micros("landed").alias("landed_at"), "competition", "season",
        *(F.when(moved, F.timestamp_micros(F.when(moved, F.col(c)).cast("bigint"))).alias(f"{c}_kickoff") for c in ("old", "new")),
        *(F.when(corrected, F.col(c)).alias(f"{c}_score") for c in ("old", "new")),
    )


def stream_change_alerts(
    spark: SparkSession, landing_dir: str, alerts_dir: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Add the alerts of all files that landed since the last run to `alerts_dir`; returns all alerts."""
    query = (
        change_alerts(feed_stream(spark, landing_dir, files_per_batch))
        .writeStream.format("parquet")
        .option("path", alerts_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(_ALERTS).parquet(alerts_dir)


# Reference SQL (DuckDB, session zone UTC) of all alerts.
CHANGE_ALERTS_SQL = f"""
WITH states AS (
  SELECT id, fetch_id, fetched_at, landed_at, competition, season,
         dense_rank() OVER (PARTITION BY id ORDER BY fetched_at, fetch_id) AS version,
         CAST({KICKOFF_SQL_EXPR} AS VARCHAR) AS kickoff,
         CASE WHEN status = 'FINISHED' THEN score.full_time.home || '-' || score.full_time.away END AS score_text
  FROM (SELECT DISTINCT * FROM match_feed)),
readings AS (
  SELECT *, 'kickoff' AS kind, kickoff AS said FROM states WHERE kickoff IS NOT NULL
  UNION ALL
  SELECT *, 'score' AS kind, score_text AS said FROM states WHERE score_text IS NOT NULL),
compared AS (
  SELECT *, max(version) OVER earlier AS known_version, arg_max(said, version) OVER earlier AS known
  FROM readings
  WINDOW earlier AS (PARTITION BY id, kind ORDER BY landed_at, fetched_at, fetch_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT id AS match_id, fetch_id, kind, landed_at, competition, season,
       CASE WHEN kind = 'kickoff' THEN CAST(known AS TIMESTAMP) END AS old_kickoff,
       CASE WHEN kind = 'kickoff' THEN CAST(said AS TIMESTAMP) END AS new_kickoff,
       CASE WHEN kind = 'score' THEN known END AS old_score,
       CASE WHEN kind = 'score' THEN said END AS new_score
FROM compared WHERE version > known_version AND said <> known
"""
