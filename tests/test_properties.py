"""Laws of the league table on random leagues (hypothesis)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitchside.operators.reshape import team_matches
from pitchside.operators.table import standings, standings_as_of, roster
from pitchside.sources.feed import MATCHES_DDL

CLUBS = ["Alder", "Birch", "cedar", "Dunmore", "Élan", "Fern"]


@st.composite
def leagues(draw):
    """A random set of matches of two tables, with random scores and statuses."""
    rows = []
    mid = 0
    for comp in ("A", "B"):
        n = draw(st.integers(min_value=2, max_value=5))
        clubs = CLUBS[:n]
        for h in clubs:
            for a in clubs:
                if h == a or not draw(st.booleans()):
                    continue
                mid += 1
                status = draw(st.sampled_from(["FINISHED", "FINISHED", "SCHEDULED", "POSTPONED"]))
                hg = draw(st.integers(0, 5)) if status == "FINISHED" else None
                ag = draw(st.integers(0, 5)) if status == "FINISHED" else None
                day = draw(st.integers(1, 10))
                kick = dt.datetime(2020, 8, 1) + dt.timedelta(days=draw(st.integers(0, 60)), hours=mid % 7)
                rows.append((comp, 2020, mid, day, kick, status, h, a, hg, ag, None))
    return rows


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(leagues())
def test_standings_laws_and_independence(spark, rows):
    matches = spark.createDataFrame(rows, MATCHES_DDL)
    fin = matches.where("status = 'FINISHED' AND home_goals IS NOT NULL AND away_goals IS NOT NULL")
    table = standings(team_matches(fin)).collect()
    by_k = {}
    for r in table:
        by_k.setdefault(r["competition"], []).append(r)
        assert r["played"] == r["won"] + r["drawn"] + r["lost"]
        assert r["points"] == 3 * r["won"] + r["drawn"]
    for comp, rs in by_k.items():
        assert sum(r["won"] for r in rs) == sum(r["lost"] for r in rs)
        assert sum(r["goals_for"] for r in rs) == sum(r["goals_against"] for r in rs)
        assert sorted(r["position"] for r in rs) == list(range(1, len(rs) + 1))
    # Another table, row order and partitioning change nothing.
    only_a = spark.createDataFrame([r for r in reversed(rows) if r[0] == "A"], MATCHES_DDL).repartition(3)
    fin_a = only_a.where("status = 'FINISHED' AND home_goals IS NOT NULL AND away_goals IS NOT NULL")
    alone = sorted(tuple(r) for r in standings(team_matches(fin_a)).collect())
    assert alone == sorted(tuple(r) for r in table if r["competition"] == "A")
    # Far enough into the season the as-of table has every roster club and agrees on totals.
    as_of = {r["team"]: r for r in standings_as_of(team_matches(fin), roster(matches), 99).collect() if r["competition"] == "A"}
    for r in by_k.get("A", []):
        assert as_of[r["team"]]["points"] == r["points"]
        assert as_of[r["team"]]["played"] == r["played"]
