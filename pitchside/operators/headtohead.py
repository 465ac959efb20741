"""Head-to-head records: against one focus club, and between every pair of clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.reshape import TEAM_MATCHES_SQL
from pitchside.rules import DEFAULT_RULES, K, Rules


def head_to_head(tm: DataFrame, focus: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Points the focus club took from each opponent it met, per table."""
    meetings = F.count(F.lit(1))
    return (
        tm.where(F.col("team") == F.lit(focus))
        .groupBy(*K, "opponent")
        .agg(meetings.alias("meetings"), F.sum("points").cast("long").alias("points_taken"))
        .select(
            *K,
            "opponent",
            "meetings",
            "points_taken",
            (F.col("points_taken") / (F.lit(rules.win_points) * F.col("meetings"))).alias("share_taken"),
            ((F.lit(rules.meetings_per_season) - F.col("meetings")) * rules.win_points).cast("long").alias(
                "points_left"
            ),
        )
    )


def focus_scores(summary: DataFrame, focus: str) -> DataFrame:
    """Scorelines of each club's earliest meetings with the focus club, by the focus venue.

    `summary` is team_summary(..., focus=focus), which carries the earliest
    meeting at each venue as a min over (kickoff, match_id, ...) structs.
    """
    return summary.where(F.col("team") != F.lit(focus)).select(
        *K, "team", "focus_home", "focus_away", "focus_home_own", "focus_away_own"
    )


def head_to_head_all_pairs(tm: DataFrame) -> DataFrame:
    """All-time record of every club against every opponent per competition."""
    return tm.groupBy("competition", "team", "opponent").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("result") == "W").alias("won"),
        F.count_if(F.col("result") == "D").alias("drawn"),
        F.count_if(F.col("result") == "L").alias("lost"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
        F.sum("points").cast("long").alias("points"),
    )


# Reference SQL (DuckDB) with the focus club 'Real Merewood'.

HEAD_TO_HEAD_SQL = f"""
WITH tm AS ({TEAM_MATCHES_SQL})
SELECT competition, season, opponent, count(*) AS meetings, sum(points) AS points_taken,
       sum(points) / (3.0 * count(*)) AS share_taken, (2 - count(*)) * 3 AS points_left
FROM tm WHERE team = 'Real Merewood' GROUP BY ALL
"""

FOCUS_SCORES_SQL = f"""
WITH tm AS ({TEAM_MATCHES_SQL}),
clubs AS (SELECT DISTINCT competition, season, team FROM tm WHERE team <> 'Real Merewood'),
h AS (SELECT competition, season, team, score, goals_against || '-' || goals_for AS own,
             row_number() OVER (PARTITION BY competition, season, team ORDER BY kickoff, match_id) rn
      FROM tm WHERE opponent = 'Real Merewood' AND venue = 'A'),
a AS (SELECT competition, season, team, score, goals_against || '-' || goals_for AS own,
             row_number() OVER (PARTITION BY competition, season, team ORDER BY kickoff, match_id) rn
      FROM tm WHERE opponent = 'Real Merewood' AND venue = 'H')
SELECT c.competition, c.season, c.team, h.score AS focus_home, a.score AS focus_away,
       h.own AS focus_home_own, a.own AS focus_away_own
FROM clubs c
LEFT JOIN h ON h.competition = c.competition AND h.season = c.season AND h.team = c.team AND h.rn = 1
LEFT JOIN a ON a.competition = c.competition AND a.season = c.season AND a.team = c.team AND a.rn = 1
"""

HEAD_TO_HEAD_ALL_PAIRS_SQL = f"""
WITH tm AS ({TEAM_MATCHES_SQL})
SELECT competition, team, opponent, count(*) AS played,
       sum(CASE WHEN result = 'W' THEN 1 ELSE 0 END) AS won,
       sum(CASE WHEN result = 'D' THEN 1 ELSE 0 END) AS drawn,
       sum(CASE WHEN result = 'L' THEN 1 ELSE 0 END) AS lost,
       sum(goals_for) AS goals_for, sum(goals_against) AS goals_against, sum(points) AS points
FROM tm GROUP BY ALL
"""
