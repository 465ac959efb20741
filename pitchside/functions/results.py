"""Match outcome expressions: result letters and points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.rules import DEFAULT_RULES, Rules


def result_from_goals(goals_for: Column | str, goals_against: Column | str) -> Column:
    """'W', 'D' or 'L' from the goals of one side; null when a goal is null."""
    gf = F.col(goals_for) if isinstance(goals_for, str) else goals_for
    ga = F.col(goals_against) if isinstance(goals_against, str) else goals_against
    return F.when(gf > ga, "W").when(gf == ga, "D").when(gf < ga, "L")


def points_of(result: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """League points of a result letter."""
    r = F.col(result) if isinstance(result, str) else result
    return (
        F.when(r == "W", F.lit(rules.win_points))
        .when(r == "D", F.lit(rules.draw_points))
        .when(r == "L", F.lit(rules.loss_points))
    )


def result_from_winner(winner: Column | str, side: str) -> Column:
    """Result of one side ('HOME' or 'AWAY') read from the feed's winner flag.

    Its own side wins, the other side's flag is a loss, any other non-null value
    is a draw, and a null flag gives null. Comparison is exact.
    """
    w = F.col(winner) if isinstance(winner, str) else winner
    own, other = ("HOME_TEAM", "AWAY_TEAM") if side == "HOME" else ("AWAY_TEAM", "HOME_TEAM")
    return F.when(w == own, "W").when(w == other, "L").when(w.isNotNull(), "D")


def winner_from_goals(home_goals: Column | str, away_goals: Column | str) -> Column:
    """HOME_TEAM, AWAY_TEAM or DRAW from the goals; null without goals."""
    h = F.col(home_goals) if isinstance(home_goals, str) else home_goals
    a = F.col(away_goals) if isinstance(away_goals, str) else away_goals
    return F.when(h > a, "HOME_TEAM").when(h < a, "AWAY_TEAM").when(h == a, "DRAW")
