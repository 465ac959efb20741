"""Rows that a job derives or compares stay in the tasks that hold them."""

import datetime as dt

from pitchside.operators.backfill import standings_every_day
from pitchside.operators.context import match_context
from pitchside.sources.feed import MATCHES_DDL
from pitchside.sources.tables import CLUB_ALIASES, MATCH_FEED

DAY = dt.datetime(2024, 8, 17, 12, tzinfo=dt.timezone.utc)


def moved(df):
    """The columns by which rows move between tasks, without their numbers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [[c.split("#")[0].strip() for c in part.split(")")[0].split(",")[:-1]] for part in plan.split("hashpartitioning(")[1:]]


def test_clubs_at_every_kickoff_are_made_in_place(spark):
    rows = [("TPL", 2024, i, i, DAY + dt.timedelta(days=i), "FINISHED", home, away, 2, 1, "HOME_TEAM") for i, home, away in ((1, "A", "B"), (2, "C", "A"), (3, "B", "A"))]
    found = match_context(spark.createDataFrame(rows, MATCHES_DDL))
    assert not [columns for columns in moved(found) if "team" in columns]
    last = found.filter("match_id = 3").first()
    assert (last.home_played, last.home_position, last.home_form) == (1, 3, "L")
    assert (last.away_played, last.away_position, last.away_form) == (2, 2, "WL")


def test_tables_of_every_day_are_made_in_place(spark):
    def landed(fetch, day, match, home, away, goals):
        at = DAY + dt.timedelta(days=day)
        score = ("DRAW", goals, (None, None))
        return fetch, at, at, "TPL", 2024, match, "2024-08-17T14:00:00Z", "FINISHED", 1, (1, home), (2, away), score

    feed = [landed(1, 0, 10, "A", "B", (1, 0)), landed(2, 1, 11, "C", "D", (3, 0)), landed(3, 2, 10, "A", "B", (0, 1))]
    found = standings_every_day(spark.createDataFrame(feed, MATCH_FEED), spark.createDataFrame([], CLUB_ALIASES))
    assert not [columns for columns in moved(found) if "team" in columns]
    leaders = {(r.run_date.day, r.position): (r.team, r.points) for r in found.collect() if r.position < 3}
    assert leaders == {(17, 1): ("A", 3), (17, 2): ("B", 0), (18, 1): ("C", 3), (18, 2): ("A", 3), (19, 1): ("C", 3), (19, 2): ("B", 3)}
