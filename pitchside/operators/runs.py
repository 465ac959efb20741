"""Runs of a club's matches as explicit spans: unbeaten ones, and those with little rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.sources.feed import CURRENT_MATCHES_SQL


def unbeaten_run_spans(tm: DataFrame) -> DataFrame:
    """Every maximal block of consecutive W/D results per competition and club.

    A running count of losses numbers the blocks; the window is one club's
    matches in one competition, and the blocks are then a grouped aggregate.
    """
    club = ("competition", "team")
    order = Window.partitionBy(*club).orderBy("kickoff", "match_id")
    rows = tm.select(
        *club,
        "match_id",
        "kickoff",
        "result",
        F.sum(F.when(F.col("result") == "L", 1).otherwise(0)).over(order).alias("block"),
        F.max(F.struct("kickoff", "match_id")).over(Window.partitionBy(*club)).alias("last_game"),
    )
    spans = (
        rows.where(F.col("result") != "L")
        .groupBy(*club, "block")
        .agg(
            F.min(F.struct("kickoff", "match_id")).alias("first"),
            F.max(F.struct("kickoff", "match_id")).alias("last"),
            F.count(F.lit(1)).alias("length"),
            F.max("last_game").alias("last_game"),
        )
    )
    return spans.select(
        *club,
        F.col("first.match_id").alias("first_match_id"),
        F.col("first.kickoff").alias("first_kickoff"),
        F.col("last.kickoff").alias("last_kickoff"),
        "length",
        (F.col("last") == F.col("last_game")).alias("ongoing"),
    )


def congested_spells(matches: DataFrame, rest: str = "96 hours") -> DataFrame:
    """Every longest run of matches of a club with at most `rest` between kickoffs, across seasons.

    Played, running and scheduled matches count; postponed ones have no valid date.
    """
    dated = matches.where(F.col("status").isin("FINISHED", "IN_PLAY", "SCHEDULED") & F.col("kickoff").isNotNull())
    sides = F.explode(F.array_distinct(F.array("home_team", "away_team")))
    rows = dated.select("competition", sides.alias("team"), "kickoff").where("team is not null")
    # A session goes on while the next match kicks off within the gap, its end included.
    spells = rows.groupBy("competition", "team", F.session_window("kickoff", rest)).agg(
        F.min("kickoff").alias("first_kickoff"), F.max("kickoff").alias("last_kickoff"), F.count("*").alias("matches")
    )
    return spells.where("matches > 1").drop("session_window")


# Reference SQL (DuckDB): a spell begins where more than four days lie before a match.
CONGESTED_SPELLS_SQL = f"""
WITH m AS (SELECT * FROM ({CURRENT_MATCHES_SQL}) c
           WHERE kickoff IS NOT NULL AND status IN ('FINISHED', 'IN_PLAY', 'SCHEDULED')),
t AS (SELECT competition, match_id, home_team AS team, kickoff FROM m
      UNION SELECT competition, match_id, away_team, kickoff FROM m),
g AS (SELECT *, coalesce(kickoff - lag(kickoff) OVER c > INTERVAL 96 HOURS, true) AS rested FROM t
      WHERE team IS NOT NULL WINDOW c AS (PARTITION BY competition, team ORDER BY kickoff, match_id)),
s AS (SELECT *, count(*) FILTER (rested) OVER (PARTITION BY competition, team ORDER BY kickoff, match_id) AS spell FROM g)
SELECT competition, team, min(kickoff) AS first_kickoff, max(kickoff) AS last_kickoff, count(*) AS matches
FROM s GROUP BY competition, team, spell HAVING count(*) > 1
"""
