"""League tables of all past days, each from what had landed by then.

The feed is read once. A match's known state changes on few days; each change takes
the old result out of the clubs' totals and puts the new one in. Running sums of these
changes give every day's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.text import strip_space
from pitchside.operators.reshape import gathered_by_table, team_matches
from pitchside.operators.table import STANDINGS_COLUMNS, number_positions, rules_order
from pitchside.rules import DEFAULT_RULES, K, Rules
from pitchside.sources.feed import KICKOFF_SQL_EXPR, apply_aliases, is_finished, raw_states

_TOTALS = ["played", "won", "drawn", "lost", "goals_for", "goals_against", "points"]


def result_changes(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every change of a match's known result, as a finished match with `run_date` and `sign`.

    On the UTC day on which a newer state landed, the result known before leaves
    (`sign` -1) and the new one enters (1); a state that isn't finished has none. States
    that landed late, after newer ones, change nothing. Kickoffs and matchdays are left out.
    """
    version = ["fetched_at", "fetch_id"]
    result = F.when(is_finished(), F.struct(*K, "home_name", "away_name", "home_goals", "away_goals")).alias("result")
    raw = raw_states(feed, "landed_at").select("match_id", F.to_date("landed_at").alias("run_date"), F.struct(*version, result).alias("state"))
    # All steps for a match follow where its states were gathered.
    newest = F.max_by("state", F.struct(*[F.col(f"state.{c}") for c in version])).alias("newest")
    daily = raw.repartition("match_id").groupBy("match_id", "run_date").agg(newest)
    days = Window.partitionBy("match_id").orderBy("run_date")
    before = F.max("newest").over(days.rowsBetween(Window.unboundedPreceding, -1))
    known = daily.withColumn("before", before)
    newer = F.struct(*[F.col(f"newest.{c}") for c in version]) > F.struct(*[F.col(f"before.{c}") for c in version])
    changed = known.filter(F.col("before").isNull() | newer)
    sides = F.array(
        F.struct(F.lit(1).alias("sign"), F.col("newest.result").alias("result")),
        F.struct(F.lit(-1).alias("sign"), F.col("before.result").alias("result")),
    )
    rows = changed.select("match_id", "run_date", F.inline(sides)).filter("result is not null").select("match_id", "run_date", "sign", "result.*")
    shaped = rows.withColumns(
        {
            "home_team": strip_space("home_name"),
            "away_team": strip_space("away_name"),
            "matchday": F.lit(None).cast("int"),
            "kickoff": F.lit(None).cast("timestamp"),
        }
    )
    return apply_aliases(shaped, aliases, ["home_team", "away_team"])


def standings_every_day(feed: DataFrame, aliases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every table on each UTC day on which rows of its competition and season landed.

    A day's table rests on the newest states that had landed by its end. Days before
    the first finished match have no rows.
    """
    sides = team_matches(result_changes(feed, aliases), rules, ("run_date", "sign"))

    def change(value: F.Column) -> F.Column:
        return F.sum(F.col("sign") * value).cast("long")

    totals = {"played": F.lit(1), "won": F.col("result") == "W", "drawn": F.col("result") == "D", "lost": F.col("result") == "L"}
    totals |= {c: F.col(c) for c in ("goals_for", "goals_against", "points")}
    moved = sides.select(*K, "team", "run_date", "sign", "result", "goals_for", "goals_against", "points")
    days = feed.groupBy(*K).agg(F.collect_set(F.to_date("landed_at")).alias("days"))
    moved, days = gathered_by_table(feed, moved, days)
    changes = moved.groupBy(*K, "team", "run_date").agg(*[change(v.cast("long")).alias(c) for c, v in totals.items()])

    # Sums hold from a club's change until its next one. A table's rows for these days are made
    # where its changes were gathered, so that changes move between tasks, not every day's table.
    own = Window.partitionBy(*K, "team").orderBy("run_date")
    so_far = [F.sum(c).over(own.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in _TOTALS]
    sums = changes.select(*K, "team", "run_date", *so_far, F.lead("run_date").over(own).alias("next")).filter("played > 0")
    held = F.filter("days", lambda d: (d >= F.col("run_date")) & (F.col("next").isNull() | (d < F.col("next"))))
    tables = sums.hint("merge").join(days, list(K)).withColumn("run_date", F.explode(held))
    tables = tables.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
    return number_positions(tables, rules_order(rules), keys=("run_date", *K)).select("run_date", *STANDINGS_COLUMNS)


# Reference SQL (DuckDB): the standings over the feed cut at each day, one by one.
STANDINGS_EVERY_DAY_SQL = f"""
WITH d AS (SELECT DISTINCT competition AS c, season AS s, CAST(landed_at AS DATE) AS run_date FROM match_feed),
m AS (SELECT DISTINCT competition AS c, season AS s, id FROM match_feed),
known AS (
  SELECT d.c, d.s, d.run_date, f.*, {KICKOFF_SQL_EXPR} AS kickoff,
         row_number() OVER (PARTITION BY d.c, d.s, d.run_date, f.id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM d JOIN m ON m.c = d.c AND m.s = d.s
  JOIN match_feed f ON f.id = m.id AND CAST(f.landed_at AS DATE) <= d.run_date),
a AS (SELECT DISTINCT name, alias FROM club_aliases),
f AS (
  SELECT run_date, competition, season, coalesce(ah.alias, trim(home_team.short_name)) AS home,
         coalesce(aa.alias, trim(away_team.short_name)) AS away,
         score.full_time.home AS hg, score.full_time.away AS ag
  FROM known LEFT JOIN a ah ON ah.name = trim(home_team.short_name)
  LEFT JOIN a aa ON aa.name = trim(away_team.short_name)
  WHERE rn = 1 AND competition = c AND season = s AND status = 'FINISHED'
    AND score.full_time.home IS NOT NULL AND score.full_time.away IS NOT NULL),
t AS (SELECT run_date, competition, season, home AS team, hg AS gf, ag AS ga FROM f
      UNION ALL SELECT run_date, competition, season, away, ag, hg FROM f),
totals AS (
  SELECT run_date, competition, season, team, count(*) AS played, count(*) FILTER (gf > ga) AS won,
         count(*) FILTER (gf = ga) AS drawn, count(*) FILTER (gf < ga) AS lost, sum(gf) AS goals_for,
         sum(ga) AS goals_against, sum(gf) - sum(ga) AS goal_diff,
         3 * count(*) FILTER (gf > ga) + count(*) FILTER (gf = ga) AS points
  FROM t GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY run_date, competition, season
                             ORDER BY points DESC, goal_diff DESC, team) AS position FROM totals
"""
