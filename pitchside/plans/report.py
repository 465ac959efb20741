"""The league report: standings enriched with movement, form, runs, rates, the
record against a focus club, projections, crests and next fixtures.

The per-club measures come from one fused aggregate (team_summary); the
table-level inputs (club counts, latest round) and the crest lookup join as
small lookups, and next fixtures join on (K, team).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.rounding import round_exact
from pitchside.functions.text import crest_tag, html_escape
from pitchside.operators.table import (
    STANDINGS_COLUMNS,
    number_positions,
    roster,
    season_summary,
    table_order,
    team_summary,
)
from pitchside.rules import DEFAULT_RULES, K, Rules
from pitchside.sources.feed import finished
from pitchside.operators.reshape import team_matches

REPORT_COLUMNS = [
    "competition", "season", "team", "position", "movement", "crest", "played", "won",
    "drawn", "lost", "goals_for", "goals_against", "goal_diff", "points", "f5", "f4",
    "f3", "f2", "f1", "longest_unbeaten", "current_unbeaten", "win_rate", "form_share",
    "points_pg", "home_points_pg", "away_points_pg", "goal_diff_pg", "clean_sheets",
    "focus_home", "focus_away", "points_taken", "points_left", "share_taken",
    "max_points", "expected_rounded", "next_opponent",
]


def crest_lookup(table: DataFrame, crests: DataFrame) -> DataFrame:
    """Each table row's crest URL and escaped image tag ('-' without a crest)."""
    c = crests.select(F.col("team").alias("_crest_team"), "url")
    return table.join(c, table["team"] == c["_crest_team"], "left").select(
        *K, "team", "url", crest_tag("url").alias("crest")
    )


def league_report(matches: DataFrame, crests: DataFrame, focus: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The full report of every competition and season, one row per club.

    One pass over the current matches (season_summary), joined with the crest list.
    """
    s = season_summary(matches, rules, focus=focus)
    s = s.join(
        crests.select(F.col("team").alias("_crest_team"), "url"),
        F.col("team") == F.col("_crest_team"),
        "left",
    )
    p = F.col("played")
    remaining = F.lit(rules.meetings_per_season) * (F.col("clubs") - 1) - p
    met = F.col("meetings") > 0
    return s.select(
        *K,
        "team",
        "position",
        "movement",
        crest_tag("url").alias("crest"),
        "played",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        "goal_diff",
        "points",
        "f5",
        "f4",
        "f3",
        "f2",
        "f1",
        "longest_unbeaten",
        "current_unbeaten",
        (F.col("won") / p).alias("win_rate"),
        "form_share",
        (F.col("points") / p).alias("points_pg"),
        F.try_divide(F.col("home_points"), F.nullif(F.col("home_played"), F.lit(0))).cast("double").alias(
            "home_points_pg"
        ),
        F.try_divide(F.col("away_points"), F.nullif(F.col("away_played"), F.lit(0))).cast("double").alias(
            "away_points_pg"
        ),
        (F.col("goal_diff") / p).alias("goal_diff_pg"),
        "clean_sheets",
        "focus_home",
        "focus_away",
        F.when(met, F.col("focus_points_raw")).alias("points_taken"),
        F.when(met, (F.lit(rules.meetings_per_season) - F.col("meetings")) * rules.win_points)
        .cast("long")
        .alias("points_left"),
        F.when(met, F.col("focus_points_raw") / (F.lit(rules.win_points) * F.col("meetings"))).alias(
            "share_taken"
        ),
        (remaining * rules.win_points + F.col("points")).cast("long").alias("max_points"),
        F.rint(F.col("points") / p * remaining + F.col("points")).cast("long").alias("expected_rounded"),
        F.col("next_label").alias("next_opponent"),
    )


# The document's columns: the club first, then the report's own order.
DOCUMENT_COLUMNS = ["position", "movement", "crest", "team", *REPORT_COLUMNS[REPORT_COLUMNS.index("played") :]]

_PERCENT = {"win_rate", "form_share", "share_taken"}
_TWO_PLACES = {"points_pg", "home_points_pg", "away_points_pg", "goal_diff_pg"}


def _cell(name: str) -> Column:
    c = F.col(name)
    if name in _PERCENT:
        text = F.concat(F.rint(c * 100).cast("long").cast("string"), F.lit("%"))
    elif name in _TWO_PLACES:
        text = F.expr(f"format_number(`{name}`, '0.00')")
    elif name == "crest":
        text = c  # already an escaped tag
    else:
        text = html_escape(c.cast("string"))
    return F.concat(F.lit("<td>"), F.coalesce(text, F.lit("-")), F.lit("</td>"))


def report_html(report: DataFrame) -> DataFrame:
    """One HTML table per (competition, season), rows in position order.

    Shares show as whole percents, rates per game with two decimals, and missing
    values as '-'. A table's rows, one per club, are gathered and joined into one text.
    """
    header = "".join(f"<th>{c}</th>" for c in DOCUMENT_COLUMNS)
    row = F.concat(F.lit("<tr>"), *[_cell(c) for c in DOCUMENT_COLUMNS], F.lit("</tr>"))
    rows = F.sort_array(F.collect_list(F.struct("position", row.alias("tr"))))["tr"]
    return report.groupBy(*K).agg(
        F.concat(
            F.lit(f"<table><thead><tr>{header}</tr></thead><tbody>"),
            F.array_join(rows, ""),
            F.lit("</tbody></table>"),
        ).alias("html")
    )


def write_report_html(documents: DataFrame, path: str, run_date: str) -> None:
    """Write each document under run_date=<date>/competition=/season=.

    All documents of an earlier run for the date are replaced; other dates stay.
    """
    # One row per table: hash partitioning spreads the documents over all tasks.
    n = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        documents.select(*K, "html")
        .repartition(n, *K)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*K)
        .text(f"{path}/run_date={run_date}")
    )


def focus_table_as_of(
    matches: DataFrame, n: int, focus: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Table after matchday n with rounded rates, newest-first form and the focus record."""
    tm = team_matches(finished(matches), rules).where(F.col("matchday") <= n)
    s = team_summary(tm, rules, focus=focus)
    clubs = roster(matches).select(*K, "team")
    t = clubs.join(s, [*K, "team"], "left")
    zero = ["played", "won", "drawn", "lost", "goals_for", "goals_against", "points", "clean_sheets"]
    t = t.select(
        *K,
        "team",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zero],
        "form_newest_first",
        "focus_home_own",
        "focus_away_own",
        F.coalesce(F.col("meetings"), F.lit(0)).alias("meetings"),
        F.coalesce(F.col("focus_points_raw"), F.lit(0)).cast("long").alias("focus_points"),
    ).withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
    t = number_positions(t, table_order(F.desc("goals_for")))
    played = F.nullif(F.col("played"), F.lit(0))
    meetings = F.nullif(F.col("meetings"), F.lit(0))
    return t.select(
        *K,
        "team",
        "played",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        F.col("goal_diff").alias("goal_difference"),
        "points",
        F.coalesce(F.col("form_newest_first"), F.lit("")).alias("form"),
        round_exact(F.try_divide(F.col("won") * 100, played), 1).alias("win_pct"),
        round_exact(F.try_divide(F.col("goals_for"), played), 2).alias("goals_scored_pg"),
        round_exact(F.try_divide(F.col("goals_against"), played), 2).alias("goals_conceded_pg"),
        round_exact(F.try_divide(F.col("goal_diff"), played), 2).alias("goal_diff_pg"),
        "clean_sheets",
        round_exact(F.try_divide(F.col("points"), played), 2).alias("points_pg"),
        F.coalesce(F.col("focus_home_own"), F.lit("")).alias("team_home_score"),
        F.coalesce(F.col("focus_away_own"), F.lit("")).alias("team_away_score"),
        "focus_points",
        ((F.lit(rules.meetings_per_season) - F.col("meetings")) * rules.win_points).cast("long").alias(
            "remaining_points"
        ),
        F.rint(F.try_divide(F.col("focus_points") * 100, F.lit(rules.win_points) * meetings)).alias("pct_taken"),
        "position",
    )


__all__ = [
    "REPORT_COLUMNS",
    "STANDINGS_COLUMNS",
    "crest_lookup",
    "focus_table_as_of",
    "league_report",
    "report_html",
    "write_report_html",
]
