"""How both clubs of a match stood just before its kickoff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.reshape import TEAM_MATCHES_SQL, gathered_by_table, team_matches
from pitchside.operators.table import number_positions, rules_order
from pitchside.rules import DEFAULT_RULES, K, Rules
from pitchside.sources.feed import CURRENT_MATCHES_SQL, is_finished

_SIDES = ("home", "away")


def tables_at_kickoffs(matches: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every club that has played, at every kickoff of its table: played, points, position and form.

    Only finished matches with an earlier kickoff count; `plays` tells whether the club has
    a match at that kickoff. The rows of a table are made where its matches were gathered,
    so that only matches move between tasks, not each club at each kickoff.
    """
    dated = matches.filter("kickoff is not null").withColumn("counts", is_finished())
    kickoffs = dated.groupBy(*K).agg(F.sort_array(F.collect_set("kickoff")).alias("kickoffs"))
    sides = team_matches(dated, rules, ("counts",)).filter("team is not null")
    sides = sides.select(*K, "team", "kickoff", "match_id", "counts", "points", "goals_for", "goals_against", "result")
    sides, kickoffs = gathered_by_table(dated, sides, kickoffs)

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("counts"), value)), F.lit(0)).cast("long")

    results = F.sort_array(F.collect_list(F.when(F.col("counts"), F.struct("match_id", "result"))))
    own = sides.groupBy(*K, "team", "kickoff").agg(
        total(F.lit(1)).alias("played"),
        total(F.col("points")).alias("points"),
        total(F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
        total(F.col("goals_for")).alias("goals_for"),
        F.array_join(F.transform(results, lambda g: g["result"]), "").alias("results"),
    )
    season = Window.partitionBy(*K, "team").orderBy("kickoff")
    so_far = season.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [F.sum(c).over(so_far).alias(c) for c in ("played", "points", "goal_diff", "goals_for")]
    form = F.substring(F.array_join(F.collect_list("results").over(so_far), ""), -rules.form_length, rules.form_length).alias("form")
    after = own.select(*K, "team", "kickoff", *totals, form, F.lead("kickoff").over(season).alias("next")).filter("played > 0")

    # Results at a kickoff count from the table's next one on, up to the club's own next one.
    first = F.array_position("kickoffs", F.col("kickoff")) + 1
    last = F.coalesce(F.array_position("kickoffs", F.col("next")), F.size("kickoffs"))
    counted_at = F.slice("kickoffs", first.cast("int"), (last - first + 1).cast("int"))
    grid = after.hint("merge").join(kickoffs, list(K)).withColumn("kickoff", F.explode(counted_at))
    tables = grid.withColumn("plays", F.col("kickoff").eqNullSafe(F.col("next"))).drop("next", "kickoffs")
    return number_positions(tables, rules_order(rules), keys=(*K, "kickoff"))


def match_context(matches: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Both clubs' played matches, points, position and form just before each match with a kickoff.

    A club without an earlier finished match has 0 played matches and points, and neither
    position nor form; so has a missing club name, which takes no place in the table.
    Matches with the same kickoff don't see each other.
    """
    tables = tables_at_kickoffs(matches, rules).filter("plays")
    found = matches.filter("kickoff is not null")
    for side in _SIDES:
        own = tables.select(*K, "kickoff", F.col("team").alias(f"{side}_team"), *[F.col(c).alias(f"{side}_{c}") for c in ("played", "points", "position", "form")])
        found = found.join(own, [*K, "kickoff", f"{side}_team"], "left")
    counts = {f"{side}_{c}": F.coalesce(f"{side}_{c}", F.lit(0)) for side in _SIDES for c in ("played", "points")}
    shown = [f"{side}_{c}" for side in _SIDES for c in ("played", "points", "position", "form")]
    return found.withColumns(counts).select(*K, "match_id", "kickoff", "home_team", "away_team", *shown)


# Reference SQL (DuckDB): for each kickoff, the table over all earlier matches.
MATCH_CONTEXT_SQL = f"""
WITH m AS (SELECT * FROM ({CURRENT_MATCHES_SQL}) c WHERE kickoff IS NOT NULL),
tm AS (SELECT * FROM ({TEAM_MATCHES_SQL}) t WHERE kickoff IS NOT NULL AND team IS NOT NULL),
k AS (SELECT DISTINCT competition, season, kickoff AS moment FROM m),
t AS (
  SELECT competition, season, moment, team, count(*) AS played, sum(points) AS points,
         sum(goals_for - goals_against) AS gd,
         right(string_agg(result, '' ORDER BY kickoff, match_id), 5) AS form
  FROM k JOIN tm USING (competition, season) WHERE tm.kickoff < moment GROUP BY ALL),
p AS (SELECT *, row_number() OVER (PARTITION BY competition, season, moment
                                   ORDER BY points DESC, gd DESC, team) AS position FROM t)
SELECT m.competition, m.season, match_id, m.kickoff, home_team, away_team,
       coalesce(h.played, 0) AS home_played, coalesce(h.points, 0) AS home_points, h.position AS home_position, h.form AS home_form,
       coalesce(a.played, 0) AS away_played, coalesce(a.points, 0) AS away_points, a.position AS away_position, a.form AS away_form
FROM m LEFT JOIN p h ON h.competition = m.competition AND h.season = m.season AND h.moment = m.kickoff AND h.team = home_team
LEFT JOIN p a ON a.competition = m.competition AND a.season = m.season AND a.moment = m.kickoff AND a.team = away_team
"""
