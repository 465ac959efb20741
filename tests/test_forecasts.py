"""Forecasts, simulated seasons, and tables rebuilt day by day."""

import datetime as dt
import math

import numpy as np
from pitchside.operators.reshape import team_matches
from pitchside.operators.table import standings
from pitchside.plans import jobs
from pitchside.sources.feed import MATCHES_DDL
from tests.conftest import data_folder

START = dt.datetime(2023, 8, 1)


def league(rounds, goals, open_from=None):
    """Made-up matches of six clubs, all against all again and again; two kick off at a time."""
    rows, clubs = [], "ABCDEF"
    for r in range(rounds):
        for h in clubs:
            for a in clubs:
                if h != a:
                    n = len(rows)
                    hg, ag = goals(h, a, n)
                    open_ = open_from is not None and n >= open_from
                    rows.append(
                        ("L", 2023, n, r, START + dt.timedelta(hours=n // 2), "SCHEDULED" if open_ else "FINISHED", h, a, None if open_ else hg, None if open_ else ag, None)
                    )
    return rows


def test_a_rerun_replaces_one_date_or_one_table_only(spark, tmp_path):
    folder, output = data_folder("sf0.001"), f"{tmp_path}/tables"
    whole = sorted(map(tuple, jobs.report_backfill(spark, folder, output=output).collect()))
    day = whole[len(whole) // 2][0]
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "tables").rglob("*.parquet")}
    assert sorted(map(tuple, jobs.report_backfill(spark, folder, output=output, run_date=day.isoformat()).collect())) == whole
    kept = {p for p in files if p.exists() and p.stat().st_mtime_ns == files[p]}
    assert {p.parent.name for p in files} - {p.parent.name for p in kept} == {f"run_date={day}"}
    again = jobs.report_backfill(spark, folder, output=output, competition="TPL", season=2022)
    assert sorted(map(tuple, again.collect())) == whole
