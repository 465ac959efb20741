"""Jobs without a reference SQL statement, checked against brute-force Python,
exact round trips or stated laws, over the small tables."""

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.operators.reshape import team_matches
from pitchside.plans import jobs
from pitchside.plans import upsert
from pitchside.session import scratch_dir
from pitchside.sources import archive, feed
from pitchside.sources.tables import read_table
from tests.conftest import data_folder

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def small_matches(spark):
    folder = data_folder(SMALL)
    m = feed.current_matches(read_table(spark, folder, "match_feed"), read_table(spark, folder, "club_aliases"))
    return m.collect()


def _finished(rows):
    return [r for r in rows if r["status"] == "FINISHED" and r["home_goals"] is not None and r["away_goals"] is not None]


def test_elo_matches_a_sequential_fold(spark, small_matches):
    ratings = defaultdict(dict)
    games = defaultdict(lambda: defaultdict(int))
    fin = sorted(_finished(small_matches), key=lambda r: (r["kickoff"], r["match_id"]))
    for r in fin:
        rt = ratings[r["competition"]]
        rh, ra = rt.get(r["home_team"], 1500.0), rt.get(r["away_team"], 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        s = 1.0 if r["home_goals"] > r["away_goals"] else 0.5 if r["home_goals"] == r["away_goals"] else 0.0
        rt[r["home_team"]] = rh + 20 * (s - e)
        rt[r["away_team"]] = ra - 20 * (s - e)
        games[r["competition"]][r["home_team"]] += 1
        games[r["competition"]][r["away_team"]] += 1
    got = jobs.elo_ratings(spark, data_folder(SMALL)).collect()
    assert len(got) == sum(len(v) for v in ratings.values())
    for row in got:
        assert math.isclose(row["rating"], ratings[row["competition"]][row["team"]], abs_tol=1e-9)
        assert row["matches"] == games[row["competition"]][row["team"]]
    for comp, rt in ratings.items():
        assert math.isclose(sum(rt.values()), 1500 * len(rt), abs_tol=1e-6)


def test_colley_ratings_solve_the_system_and_average_one_half(spark, small_matches):
    got = jobs.colley_ratings(spark, data_folder(SMALL)).collect()
    by_k = defaultdict(dict)
    for r in got:
        by_k[(r["competition"], r["season"])][r["team"]] = r["rating"]
    fin = _finished(small_matches)
    for k, ratings in by_k.items():
        teams = sorted(ratings)
        idx = {t: i for i, t in enumerate(teams)}
        c = 2 * np.eye(len(teams))
        b = np.ones(len(teams))
        for m in fin:
            if (m["competition"], m["season"]) != k:
                continue
            h, a = idx[m["home_team"]], idx[m["away_team"]]
            c[h, h] += 1
            c[a, a] += 1
            c[h, a] -= 1
            c[a, h] -= 1
            if m["home_goals"] != m["away_goals"]:
                w, lo = (h, a) if m["home_goals"] > m["away_goals"] else (a, h)
                b[w] += 0.5
                b[lo] -= 0.5
        r = np.linalg.solve(c, b)
        for t, i in idx.items():
            assert math.isclose(ratings[t], r[i], abs_tol=1e-9)
        assert math.isclose(float(np.mean(r)), 0.5, abs_tol=1e-9)


def test_poisson_strengths_satisfy_the_likelihood_equations(spark, small_matches):
    got = jobs.poisson_strengths(spark, data_folder(SMALL)).collect()
    assert got, "some table should be fitted"
    params = defaultdict(dict)
    for r in got:
        params[(r["competition"], r["season"])][r["team"]] = r
    fin = _finished(small_matches)
    for k, clubs in params.items():
        any_row = next(iter(clubs.values()))
        mu, home = any_row["mu"], any_row["home"]
        assert abs(sum(c["attack"] for c in clubs.values())) < 1e-8
        assert abs(sum(c["defence"] for c in clubs.values())) < 1e-8
        scored_obs, scored_exp = defaultdict(float), defaultdict(float)
        total_obs = total_exp = home_obs = home_exp = 0.0
        for m in fin:
            if (m["competition"], m["season"]) != k:
                continue
            h, a = clubs[m["home_team"]], clubs[m["away_team"]]
            lam_h = math.exp(mu + home + h["attack"] - a["defence"])
            lam_a = math.exp(mu + a["attack"] - h["defence"])
            scored_obs[m["home_team"]] += m["home_goals"]
            scored_exp[m["home_team"]] += lam_h
            scored_obs[m["away_team"]] += m["away_goals"]
            scored_exp[m["away_team"]] += lam_a
            total_obs += m["home_goals"] + m["away_goals"]
            total_exp += lam_h + lam_a
            home_obs += m["home_goals"]
            home_exp += lam_h
        assert math.isclose(total_obs, total_exp, rel_tol=1e-6)
        assert math.isclose(home_obs, home_exp, rel_tol=1e-6)
        # Differences of the attack equations are the free directions of the fit.
        teams = sorted(clubs)
        diffs = [(scored_obs[t] - scored_exp[t]) for t in teams]
        assert max(abs(d - diffs[-1]) for d in diffs) < 1e-5


def test_focus_table_as_of_against_brute_force(spark, small_matches):
    n, focus = 10, jobs.FOCUS_CLUB
    got = {(r["competition"], r["season"], r["team"]): r for r in jobs.focus_table_as_of(spark, data_folder(SMALL), n, focus).collect()}
    fin = [m for m in _finished(small_matches) if m["matchday"] is not None and m["matchday"] <= n]
    roster = {(m["competition"], m["season"], t) for m in small_matches for t in (m["home_team"], m["away_team"])}
    assert set(got) == roster
    for key in roster:
        comp, season, team = key
        rows = []
        for m in fin:
            if (m["competition"], m["season"]) != (comp, season):
                continue
            if m["home_team"] == team:
                rows.append((m["kickoff"], m["match_id"], m["home_goals"], m["away_goals"], m["away_team"], "H", m))
            elif m["away_team"] == team:
                rows.append((m["kickoff"], m["match_id"], m["away_goals"], m["home_goals"], m["home_team"], "A", m))
        rows.sort(key=lambda x: (x[0], x[1]))
        res = ["W" if gf > ga else "D" if gf == ga else "L" for _, _, gf, ga, _, _, _ in rows]
        played = len(rows)
        won = res.count("W")
        pts = sum(POINT[r] for r in res)
        g = got[key]
        assert (g["played"], g["won"], g["points"]) == (played, won, pts)
        assert g["form"] == "".join(res)[-5:][::-1]
        if played:
            assert g["win_pct"] == round(100 * won / played, 1)
            assert g["points_pg"] == round(pts / played, 2)
        else:
            assert g["win_pct"] is None and g["points_pg"] is None
        vs = [x for x in rows if x[4] == focus]
        meetings = len(vs)
        focus_pts = sum(POINT["W" if ga > gf else "D" if ga == gf else "L"] for _, _, gf, ga, _, _, _ in vs)
        assert g["focus_points"] == focus_pts
        assert g["remaining_points"] == (2 - meetings) * 3
        if meetings:
            assert g["pct_taken"] == round(100 * focus_pts / (3 * meetings))
        else:
            assert g["pct_taken"] is None
        home_games = [x for x in vs if x[5] == "A"]
        expect_home = f"{home_games[0][3]}-{home_games[0][2]}" if home_games else ""
        assert g["team_home_score"] == expect_home


POINT = {"W": 3, "D": 1, "L": 0}


def test_league_report_columns_equal_their_component_jobs(spark):
    folder = data_folder(SMALL)
    report = {(r["competition"], r["season"], r["team"]): r for r in jobs.league_report(spark, folder).collect()}
    parts = {
        "standings": ["played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_diff", "points", "position"],
        "position_movement": ["movement"],
        "form_slots": ["f5", "f4", "f3", "f2", "f1", "form_share"],
        "unbeaten_runs": ["longest_unbeaten", "current_unbeaten"],
        "per_game_rates": ["win_rate", "points_pg", "goal_diff_pg"],
        "venue_splits": ["home_points_pg", "away_points_pg"],
        "clean_sheets": ["clean_sheets"],
        "season_projection": ["max_points", "expected_rounded"],
        "crest_lookup": ["crest"],
    }
    for job, cols in parts.items():
        rows = getattr(jobs, job)(spark, folder).collect()
        assert len(rows) == len(report), job
        for r in rows:
            rep = report[(r["competition"], r["season"], r["team"])]
            for c in cols:
                assert rep[c] == r[c], (job, c)
    nxt = {(r["competition"], r["season"], r["team"]): r["label"] for r in jobs.next_fixture(spark, folder).collect()}
    for k, rep in report.items():
        assert rep["next_opponent"] == nxt.get(k)
    h2h = {(r["competition"], r["season"], r["opponent"]): r for r in jobs.head_to_head(spark, folder).collect()}
    for k, rep in report.items():
        h = h2h.get(k)
        assert rep["points_taken"] == (h["points_taken"] if h else None)
        assert rep["points_left"] == (h["points_left"] if h else None)


def test_title_clinch_against_the_every_matchday_table(spark):
    folder = data_folder("sf0.01")
    got = jobs.title_clinch(spark, folder).collect()
    days = defaultdict(lambda: defaultdict(dict))
    for r in jobs.standings_every_matchday(spark, folder).collect():
        days[(r["competition"], r["season"])][r["matchday"]][r["team"]] = r
    final = defaultdict(dict)
    for r in jobs.standings(spark, folder).collect():
        final[(r["competition"], r["season"])][r["position"]] = r
    assert got
    for r in got:
        k = (r["competition"], r["season"])
        n = len(final[k])
        assert r["champion"] == final[k][1]["team"]
        assert r["margin"] == final[k][1]["points"] - final[k][2]["points"]
        expect = None
        for d in sorted(days[k]):
            tab = days[k][d]
            champ = tab[r["champion"]]["points"]
            others = max(t["points"] + 3 * (2 * (n - 1) - t["played"]) for name, t in tab.items() if name != r["champion"])
            if champ > others:
                expect = d
                break
        assert r["clinch_matchday"] == expect


def test_upsert_resumes_after_a_stop_and_ignores_reruns(spark):
    folder = data_folder(SMALL)
    feed_df = read_table(spark, folder, "match_feed")
    aliases = read_table(spark, folder, "club_aliases")
    table_dir = scratch_dir(spark, "upsert-test")
    bounds = upsert.landing_batches(feed_df, 4)
    t = F.unix_micros("landed_at")

    def batch(i):
        lo, hi = bounds[i]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t >= lo)
        if hi is not None:
            cond = cond & (t < hi)
        return feed_df.where(cond)

    # Late batches first: old states arriving after newer ones must not win.
    order = list(reversed(range(len(bounds))))
    assert upsert.merge_batch(spark, table_dir, order[0], batch(order[0]), aliases)
    # A stopped run leaves an uncommitted version folder behind.
    batch(order[1]).limit(5).write.parquet(f"{table_dir}/v-999999999999-stopped")
    for i in order[1:]:
        assert upsert.merge_batch(spark, table_dir, i, batch(i), aliases)
    assert not upsert.merge_batch(spark, table_dir, order[0], batch(order[0]), aliases)
    stored = sorted(tuple(r) for r in upsert.read_stored(spark, table_dir).collect())
    want = sorted(tuple(r) for r in feed.current_matches(feed_df, aliases).collect())
    assert stored == want


def test_archive_csv_reader_maps_columns_by_each_files_header(spark, tmp_path):
    # Made-up archive files of two eras with different column sets and orders.
    old = tmp_path / "9394"
    new = tmp_path / "2021"
    old.mkdir()
    new.mkdir()
    (old / "E0.csv").write_text(
        "\ufeffDiv,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR\nE0,14/08/93,Dolley,\"Zélholm, FC\",2,1,H\n,,,,,,\n",
        encoding="utf-8",
    )
    (new / "E1.csv").write_text(
        "Div,Date,Time,HomeTeam,AwayTeam,Referee,FTHG,FTAG,FTR,HS,AS\nE1,05/08/2020,15:00,Wex,Penham,J Doe,0,0,D,7,9\n",
        encoding="utf-8",
    )
    lines = archive.read_archive_csv(spark, [str(old / "E0.csv"), str(new / "E1.csv")])
    got = {(r["source_file"], r["line_no"]): r for r in lines.collect()}
    assert set(got) == {("9394/E0.csv", 2), ("9394/E0.csv", 3), ("2021/E1.csv", 2)}
    a = got[("9394/E0.csv", 2)]
    assert a["Div"] == "E0"
    assert (a["AwayTeam"], a["FTHG"], a["FTAG"], a["Referee"], a["HS"]) == ("Zélholm, FC", 2, 1, None, None)
    b = got[("2021/E1.csv", 2)]
    assert (b["Time"], b["Referee"], b["FTHG"], b["HS"], b["AS"]) == ("15:00", "J Doe", 0, 7, 9)
    union = {(r["source_file"], r["line_no"]): r for r in archive.archive_union(lines).collect()}
    assert set(union) == {("9394/E0.csv", 2), ("2021/E1.csv", 2)}
    assert (union[("9394/E0.csv", 2)]["season"], union[("2021/E1.csv", 2)]["season"]) == (1993, 2020)


def test_files_of_blank_lines_are_listed(spark, tmp_path):
    (tmp_path / "9394").mkdir()
    (tmp_path / "9394" / "E0.csv").write_text("Div,Date\n,\n", encoding="utf-8")
    lines = archive.read_archive_csv(spark, str(tmp_path / "9394" / "E0.csv"))
    assert [tuple(r) for r in archive.archive_selection(lines).select("source_file", "lines").collect()] == [("9394/E0.csv", 0)]


def test_dense_ids_equal_a_global_row_number(spark):
    from pyspark.sql import Window

    df = spark.range(0, 20000, numPartitions=7).select(
        (F.col("id") % 97).alias("a"), (F.col("id") * 7919 % 20011).alias("b")
    )
    got = archive.dense_order_ids(df, [F.asc("a"), F.asc("b")], "rid")
    want = df.withColumn("rid", F.row_number().over(Window.orderBy("a", "b")) - 1)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_approximate_aggregates_stay_within_their_bounds(spark):
    folder = data_folder("sf0.01")
    mf = read_table(spark, folder, "match_feed")
    exact = {
        r["competition"]: r["n"]
        for r in mf.select("competition", F.explode(F.array(F.trim("home_team.short_name"), F.trim("away_team.short_name"))).alias("x"))
        .groupBy("competition").agg(F.count_distinct("x").alias("n")).collect()
    }
    for r in jobs.approx_distinct_clubs(spark, folder).collect():
        assert abs(r["clubs_estimate"] - exact[r["competition"]]) <= 0.05 * exact[r["competition"]]
    goals = defaultdict(list)
    for m in feed.finished(feed.current_matches(mf, read_table(spark, folder, "club_aliases"))).collect():
        goals[m["competition"]].append(m["home_goals"] + m["away_goals"])
    for r in jobs.approx_goal_quantiles(spark, folder).collect():
        xs = sorted(goals[r["competition"]])
        n = len(xs)
        assert r["matches"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_standings_plan_prunes_columns_and_stays_in_the_jvm(spark):
    plan = _plan(jobs.standings(spark, data_folder(SMALL)))
    scans = [line for line in plan.split("\n") if "ReadSchema" in line or "FileScan" in line]
    assert scans
    assert not any("half_time" in line or "landed_at" in line for line in scans)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_alias_lookup_is_broadcast_when_small(spark):
    plan = _plan(jobs.alias_clubs(spark, data_folder(SMALL)))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_league_report_reads_the_feed_once(spark):
    from pitchside.plans import report as report_plan

    folder = data_folder(SMALL)
    # Another test may have cached an equal report; its cached plan would print twice.
    spark.catalog.clearCache()
    rep = report_plan.league_report(jobs._matches(spark, folder), read_table(spark, folder, "crests"), jobs.FOCUS_CLUB)
    plan = _plan(rep)
    feed_scans = [line for line in plan.split("\n") if "FileScan" in line and "match_feed" in line]
    assert len(feed_scans) == 1, feed_scans
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_jdbc_scan_reads_every_row_and_limits_only_when_asked(spark):
    folder = data_folder(SMALL)
    full = jobs.jdbc_scan(spark, folder)
    want = sorted(tuple(r) for r in read_table(spark, folder, "competitions").collect())
    assert sorted(tuple(r) for r in full.collect()) == want
    assert jobs.jdbc_scan(spark, folder, limit=3).count() == 3


def test_archive_ingest_quarantines_lines_that_cannot_form_a_match(spark):
    from pitchside.sources.tables import RESULT_FILES

    def line(n, date, home, away, fthg, ftag, time=None):
        values = {"Div": "E0", "Date": date, "Time": time, "HomeTeam": home, "AwayTeam": away, "FTHG": fthg, "FTAG": ftag}
        return tuple(["2021/E0.csv", n] + [values.get(f.name) for f in RESULT_FILES.fields[2:]])

    # Made-up archive lines: valid, abandoned, bad date, missing club, same club, blank.
    rows = [
        line(2, "14/08/21", " Dolley ", "Wex", 2, 1, "15:00"),
        line(3, "14/08/21", "Penham", "Varwood", None, None),
        line(4, "31/02/21", "Penham", "Wex", 1, 1),
        line(5, "15/08/21", None, "Wex", 0, 0),
        line(6, "15/08/21", "Wex", "Wex ", 0, 0),
        tuple(["2021/E0.csv", 7] + [None] * (len(RESULT_FILES.fields) - 2)),
    ]
    lines = spark.createDataFrame(rows, RESULT_FILES)
    matches, quarantine = archive.archive_ingest(lines)
    got = {r["home_team"]: r for r in matches.collect()}
    assert set(got) == {"Dolley", "Penham"}
    assert got["Dolley"]["status"] == "FINISHED" and got["Dolley"]["winner"] == "HOME_TEAM"
    assert got["Dolley"]["kickoff"] == dt.datetime(2021, 8, 14, 15, 0)
    assert got["Penham"]["status"] == "ABANDONED" and got["Penham"]["winner"] is None
    reasons = {r["line_no"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {4: "no valid date", 5: "no home team", 6: "same club on both sides"}


def test_movement_from_team_rows_equals_the_one_pass_summary(spark):
    from pitchside.operators import table

    folder = data_folder(SMALL)
    m = jobs._matches(spark, folder)
    from_rows = table.position_movement(team_matches(feed.finished(m)), table.latest_matchdays(m))
    one_pass = jobs.position_movement(spark, folder)
    assert sorted(map(tuple, from_rows.collect())) == sorted(map(tuple, one_pass.collect()))
