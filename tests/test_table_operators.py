"""Table, form and run operators on hand-built result sequences."""

import datetime as dt

from pyspark.sql import functions as F

from pitchside.operators.runs import unbeaten_run_spans
from pitchside.operators.table import team_summary

POINTS = {"W": 3, "D": 1, "L": 0}


def _team_rows(spark, sequences, competition="X", season=2020):
    """Team rows of one club per sequence, kicked off a day apart in sequence order.

    Rows are created in reverse order so the operators cannot rely on input order.
    """
    rows = []
    base = dt.datetime(2020, 8, 1, 15, 0)
    for team, seq in sequences.items():
        for i, r in enumerate(seq):
            gf, ga = {"W": (2, 0), "D": (1, 1), "L": (0, 1)}[r]
            rows.append(
                (competition, season, 1000 + i, i + 1, base + dt.timedelta(days=i), "H", team, "Opp",
                 gf, ga, r, POINTS[r], f"{gf}-{ga}", f"{gf}-{ga}")
            )
    rows.reverse()
    schema = (
        "competition string, season int, match_id bigint, matchday int, kickoff timestamp, venue string, "
        "team string, opponent string, goals_for int, goals_against int, result string, points int, "
        "score string, own_score string"
    )
    return spark.createDataFrame(rows, schema).repartition(3)


def test_form_runs_and_slots_follow_kickoff_order(spark):
    tm = _team_rows(spark, {"A": "WWDWLLWD", "B": "DWL", "C": "LLL", "D": "W", "E": "WDWDWD"})
    got = {r["team"]: r for r in team_summary(tm).collect()}
    assert (got["A"]["form"], got["A"]["form_newest_first"]) == ("WLLWD", "DWLLW")
    assert (got["B"]["form"], got["B"]["form_newest_first"]) == ("DWL", "LWD")
    assert (got["A"]["longest_unbeaten"], got["A"]["current_unbeaten"]) == (4, 2)
    assert (got["B"]["longest_unbeaten"], got["B"]["current_unbeaten"]) == (2, 0)
    assert (got["C"]["longest_unbeaten"], got["C"]["current_unbeaten"]) == (0, 0)
    assert [got["B"][f"f{k}"] for k in (5, 4, 3, 2, 1)] == ["D", "D", "D", "W", "L"]
    assert [got["D"][f"f{k}"] for k in (5, 4, 3, 2, 1)] == ["W"] * 5
    assert abs(got["B"]["form_share"] - 4 / 15) < 1e-12
    assert abs(got["E"]["form_share"] - 9 / 15) < 1e-12
    for r in got.values():
        assert r["current_unbeaten"] <= r["longest_unbeaten"] <= r["played"]
        assert r["played"] == r["won"] + r["drawn"] + r["lost"]


def test_positions_break_ties_by_goal_difference_then_name(spark):
    tm = _team_rows(spark, {"b": "W", "a": "W", "C": "D", "Z": "L"})
    got = {r["team"]: r["position"] for r in team_summary(tm).collect()}
    # Binary order puts upper case before lower case.
    assert got == {"a": 1, "b": 2, "C": 3, "Z": 4}


def test_unbeaten_spans_cover_every_unbeaten_result(spark):
    tm = _team_rows(spark, {"A": "WWDWLLWD", "B": "LLL", "C": "WDW"})
    spans = {(r["team"], r["first_match_id"]): r for r in unbeaten_run_spans(tm).collect()}
    assert {k: (v["length"], v["ongoing"]) for k, v in spans.items()} == {
        ("A", 1000): (4, False),
        ("A", 1006): (2, True),
        ("C", 1000): (3, True),
    }


def test_tiebreak_keys_come_from_the_rules(spark):
    from pitchside.rules import AS_OF_RULES

    # Same points and goal difference; B scored more goals.
    rows = [
        ("X", 2020, 1, 1, dt.datetime(2020, 8, 1), "H", "A", "Z", 1, 0, "W", 3, "1-0", "1-0"),
        ("X", 2020, 2, 1, dt.datetime(2020, 8, 1), "H", "B", "Y", 3, 2, "W", 3, "3-2", "3-2"),
    ]
    schema = (
        "competition string, season int, match_id bigint, matchday int, kickoff timestamp, venue string, "
        "team string, opponent string, goals_for int, goals_against int, result string, points int, "
        "score string, own_score string"
    )
    tm = spark.createDataFrame(rows, schema)
    default = {r["team"]: r["position"] for r in team_summary(tm).collect()}
    as_of = {r["team"]: r["position"] for r in team_summary(tm, AS_OF_RULES).collect()}
    assert default == {"A": 1, "B": 2}
    assert as_of == {"B": 1, "A": 2}
