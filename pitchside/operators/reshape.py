"""Unpivot of matches into team rows, the central fact table of every standings job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.results import points_of, result_from_goals
from pitchside.functions.text import scoreline
from pitchside.rules import DEFAULT_RULES, K, Rules
from pitchside.sources.feed import FINISHED_MATCHES_SQL

TEAM_MATCH_COLUMNS = [
    "competition", "season", "match_id", "matchday", "kickoff", "venue", "team",
    "opponent", "goals_for", "goals_against", "result", "points", "score", "own_score",
]

# Tables (competition and season) that one task holds, about, where all clubs at all times are made.
TABLES_TOGETHER = 100


def gathered_by_table(count_in: DataFrame, *frames: DataFrame) -> list[DataFrame]:
    """The `frames` with each table's rows in one task, and as many tasks as the tables of `count_in` need.

    Steps that make many rows from a table's few then stay within their tasks, whose size
    doesn't depend on how many tables there are.
    """
    tasks = count_in.select(*K).distinct().count() // TABLES_TOGETHER + 1
    return [df.repartition(tasks, *K) for df in frames]


def team_matches(finished_matches: DataFrame, rules: Rules = DEFAULT_RULES, carry: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per finished match, venue 'H' and 'A', each from that club's side.

    Further columns named in `carry` are kept.

    The unpivot is one `inline` of a two-element array, a narrow projection
    with no shuffle.
    """
    sides = F.array(
        F.struct(
            F.lit("H").alias("venue"),
            F.col("home_team").alias("team"),
            F.col("away_team").alias("opponent"),
            F.col("home_goals").alias("goals_for"),
            F.col("away_goals").alias("goals_against"),
        ),
        F.struct(
            F.lit("A").alias("venue"),
            F.col("away_team").alias("team"),
            F.col("home_team").alias("opponent"),
            F.col("away_goals").alias("goals_for"),
            F.col("home_goals").alias("goals_against"),
        ),
    )
    rows = finished_matches.select(
        "competition",
        "season",
        "match_id",
        "matchday",
        "kickoff",
        scoreline("home_goals", "away_goals").alias("score"),
        *carry,
        F.inline(sides),
    )
    result = result_from_goals("goals_for", "goals_against")
    return rows.select(
        "competition",
        "season",
        "match_id",
        "matchday",
        "kickoff",
        "venue",
        "team",
        "opponent",
        "goals_for",
        "goals_against",
        result.alias("result"),
        points_of(result, rules).cast("int").alias("points"),
        "score",
        scoreline("goals_for", "goals_against").alias("own_score"),
        *carry,
    )


# Reference SQL (DuckDB) of team_matches over the landed tables.

TEAM_MATCHES_SQL = f"""
WITH f AS ({FINISHED_MATCHES_SQL}),
t AS (
  SELECT competition, season, match_id, matchday, kickoff, 'H' AS venue, home_team AS team,
         away_team AS opponent, home_goals AS goals_for, away_goals AS goals_against,
         home_goals || '-' || away_goals AS score FROM f
  UNION ALL
  SELECT competition, season, match_id, matchday, kickoff, 'A', away_team, home_team,
         away_goals, home_goals, home_goals || '-' || away_goals FROM f)
SELECT competition, season, match_id, matchday, kickoff, venue, team, opponent, goals_for,
       goals_against,
       CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for = goals_against THEN 'D' ELSE 'L' END AS result,
       CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS points,
       score, goals_for || '-' || goals_against AS own_score
FROM t
"""
