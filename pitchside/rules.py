"""Scoring and reporting constants shared by the table operators."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Constants of a league competition.

    win/draw/loss points, the number of results in a form string, meetings of
    two clubs per season (a double round robin), the month a season starts,
    and the tie-break keys (descending) used between goal difference and the
    club name when ordering a table.
    """

    win_points: int = 3
    draw_points: int = 1
    loss_points: int = 0
    form_length: int = 5
    meetings_per_season: int = 2
    season_start_month: int = 8
    tiebreak: tuple[str, ...] = ()

    @property
    def form_points_max(self) -> int:
        return self.form_length * self.win_points


DEFAULT_RULES = Rules()
# Tables as of a matchday break ties on goals scored before the club name.
AS_OF_RULES = Rules(tiebreak=("goals_for",))

# Table key: every table, window and join of the standings operators is keyed by it.
K = ("competition", "season")
