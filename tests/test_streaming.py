"""Streaming jobs: restarting from the checkpoint, late files, and the HTML report writer."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from pitchside.operators import table
from pitchside.plans import jobs, report, upsert
from pitchside.session import scratch_dir
from pitchside.sources import feed
from pitchside.sources.tables import MATCH_FEED, read_table
from pitchside.streaming import change_alerts, feed_stream
from tests.conftest import data_folder
from tests.oracle import compare, duckdb_connection


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _land(df, folder, name):
    """Write rows as one landing file named `name` in `folder` (a local test folder)."""
    tmp = folder + "-tmp-" + name
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = glob.glob(_local(tmp) + "/*.parquet")[0]
    os.makedirs(_local(folder), exist_ok=True)
    os.rename(part, os.path.join(_local(folder), name + ".parquet"))


def test_stream_restarts_from_checkpoint_and_keeps_newest_states(spark):
    small = data_folder("sf0.001")
    mf = read_table(spark, small, "match_feed")
    aliases = read_table(spark, small, "club_aliases")
    work = scratch_dir(spark, "stream-test")
    landing = work + "/landing"
    newest_fetch = mf.agg(F.max("fetched_at")).first()[0]
    # The newest snapshot lands first; everything older lands afterwards, as late files.
    _land(mf.where(F.col("fetched_at") == newest_fetch), landing, "a-newest")
    first = feed_stream.stream_current_matches(spark, landing, aliases, work + "/table", work + "/ckpt")
    assert first.count() > 0
    _land(mf.where(F.col("fetched_at") < newest_fetch), landing, "b-older")
    again = feed_stream.stream_current_matches(spark, landing, aliases, work + "/table", work + "/ckpt")
    want = sorted(tuple(r) for r in feed.current_matches(mf, aliases).collect())
    assert sorted(tuple(r) for r in again.collect()) == want
    # A rerun with nothing new changes nothing.
    rerun = feed_stream.stream_current_matches(spark, landing, aliases, work + "/table", work + "/ckpt")
    assert sorted(tuple(r) for r in rerun.collect()) == want


def _state(fetch, season, status, goals):
    """One landed state of match 1, made up for the test."""
    score = (None, (goals, 0), (None, None)) if goals is not None else None
    at = dt.datetime(2024, 8, 17 + fetch)
    return (fetch, at, at, "XL", season, 1, "2024-08-17T14:00:00Z", status, 1, (1, "Ash"), (2, "Birch"), score)


def test_withdrawn_result_leaves_the_streamed_tables(spark):
    aliases = spark.createDataFrame([], "name string, alias string")
    work = scratch_dir(spark, "withdrawn-test")
    landing = work + "/landing"

    def stream():
        standings = feed_stream.stream_standings(
            spark, landing, aliases, work + "/table", work + "/standings", work + "/ckpt"
        )
        goals = feed_stream.stream_daily_goals(
            spark, landing, aliases, work + "/table-2", work + "/goals", work + "/ckpt-2"
        )
        return [r["team"] for r in standings.orderBy("position").collect()], [r["goals"] for r in goals.collect()]

    _land(spark.createDataFrame([_state(1, 2024, "FINISHED", 2)], MATCH_FEED), landing, "a")
    assert stream() == (["Ash", "Birch"], [2])
    _land(spark.createDataFrame([_state(2, 2024, "POSTPONED", None)], MATCH_FEED), landing, "b")
    assert stream() == ([], [])


def test_match_that_changes_season_is_stored_once(spark):
    aliases = spark.createDataFrame([], "name string, alias string")
    folder = scratch_dir(spark, "moved-test")
    for i, state in enumerate([_state(1, 2024, "SCHEDULED", None), _state(3, 2025, "SCHEDULED", None)]):
        assert upsert.merge_batch(spark, folder, i, spark.createDataFrame([state], MATCH_FEED), aliases)
    # An older state that arrives late changes nothing.
    late = spark.createDataFrame([_state(2, 2024, "FINISHED", 1)], MATCH_FEED)
    assert upsert.merge_batch(spark, folder, 2, late, aliases)
    stored = upsert.read_stored(spark, folder)
    assert [(r["season"], r["status"]) for r in stored.collect()] == [(2025, "SCHEDULED")]


def test_stored_files_do_not_grow_with_the_number_of_tables(spark):
    aliases = spark.createDataFrame([], "name string, alias string")
    work = scratch_dir(spark, "many-tables-test")
    states = [(*_state(1, 1900 + i, "FINISHED", 1)[:5], i, *_state(1, 1900 + i, "FINISHED", 1)[6:]) for i in range(60)]
    _land(spark.createDataFrame(states, MATCH_FEED), work + "/landing", "a")
    found = feed_stream.stream_standings(
        spark, work + "/landing", aliases, work + "/table", work + "/standings", work + "/ckpt"
    )
    assert found.count() == 120
    for folder in ("table/matches", "standings"):
        assert len(glob.glob(f"{_local(work)}/{folder}/**/*.parquet", recursive=True)) <= 8


def test_html_report_is_one_escaped_document_per_table(spark):
    small = data_folder("sf0.001")
    rep = jobs.league_report(spark, small)
    path = scratch_dir(spark, "html-test")
    report.write_report_html(report.report_html(rep), path, "2025-02-16")
    tables = {(r["competition"], r["season"]) for r in rep.select("competition", "season").distinct().collect()}
    docs = glob.glob(_local(path) + "/run_date=2025-02-16/competition=*/season=*/*.txt")
    seen = {(d.split("competition=")[1].split("/")[0], int(d.split("season=")[1].split("/")[0])) for d in docs}
    assert seen == tables
    comp, season = sorted(tables)[0]
    text = "".join(open(d, encoding="utf-8").read() for d in docs if f"competition={comp}/season={season}/" in d)
    clubs = [r["team"] for r in rep.where((F.col("competition") == comp) & (F.col("season") == season)).orderBy("position").collect()]
    positions = [text.index(f"<td>{c}</td>") for c in clubs if "&" not in c and "<" not in c]
    assert positions == sorted(positions)
    assert "&v=" not in text


def test_document_cells(spark):
    row = {c: None for c in report.REPORT_COLUMNS}
    row |= {"competition": "XL", "season": 2024, "team": "Ash & Elm", "position": 1, "crest": "-", "played": 8}
    row |= {"win_rate": 0.625, "points_pg": 1.125, "goal_diff_pg": 2.675}
    ddl = ", ".join(
        f"{c} " + ("double" if c.endswith(("rate", "share", "_pg", "share_taken")) else "int" if isinstance(v, int) else "string")
        for c, v in row.items()
    )
    html = report.report_html(spark.createDataFrame([row], ddl)).first()["html"]
    cells = html.split("<tbody><tr><td>")[1].removesuffix("</td></tr></tbody></table>").split("</td><td>")
    shown = dict(zip(report.DOCUMENT_COLUMNS, cells, strict=True))
    assert {c: v for c, v in shown.items() if v != "-"} == {
        "position": "1", "team": "Ash &amp; Elm", "played": "8",
        "win_rate": "62%", "points_pg": "1.12", "goal_diff_pg": "2.67",
    }


def test_reports_of_two_dates_share_a_folder(spark):
    small, path = data_folder("sf0.001"), scratch_dir(spark, "dates-test")
    for date in ["2025-01-01", "2025-01-02", "2025-01-02"]:
        both = jobs.dated_report_write(spark, small, date, path)
    rows = jobs.standings(spark, small).count()
    assert {str(r["run_date"]): r["count"] for r in both.groupBy("run_date").count().collect()} == {
        "2025-01-01": rows, "2025-01-02": rows
    }


def test_report_of_one_table_equals_its_part_of_the_whole(spark):
    small = data_folder("sf0.001")
    whole = jobs.league_report(spark, small)
    competition, season = whole.select("competition", "season").orderBy("competition", "season").first()
    path = scratch_dir(spark, "one-table-test")
    one = jobs.league_report(spark, small, competition=competition, season=season, output=path, run_date="2025-01-01")
    part = whole.where((F.col("competition") == competition) & (F.col("season") == season))
    assert one.count() and sorted(map(str, one.collect())) == sorted(map(str, part.collect()))
    assert len(glob.glob(_local(path) + "/run_date=2025-01-01/competition=*/season=*")) == 1


def test_change_alerts_come_once_across_restarts(spark):
    small = data_folder("sf0.001")
    feed_rows = read_table(spark, small, "match_feed")
    days = [r[0] for r in feed_rows.select(F.to_date("landed_at").alias("d")).distinct().orderBy("d").collect()]
    work = scratch_dir(spark, "alerts-test")
    cuts = [days[0], days[len(days) // 3], days[2 * len(days) // 3], dt.date(9999, 1, 1)]
    for part, (begin, end) in enumerate(zip(cuts, cuts[1:])):
        day = F.to_date("landed_at")
        _land(feed_rows.where((day >= begin) & (day < end)), f"{work}/landing", f"part-{part}")
        for _ in range(2):  # The second run finds nothing new.
            alerts = change_alerts.stream_change_alerts(spark, f"{work}/landing", f"{work}/alerts", f"{work}/ckpt")
    assert alerts.count() > 0
    assert compare(alerts, duckdb_connection(small), change_alerts.CHANGE_ALERTS_SQL) == []


def test_late_files_with_older_states_raise_no_alert(spark):
    work = scratch_dir(spark, "late-alerts-test")
    # The newest score lands first, then an older one, then a correction; the copy repeats it.
    states = [_state(3, 2024, "FINISHED", 1), _state(1, 2024, "FINISHED", 0), _state(5, 2024, "FINISHED", 2)]
    for part, state in enumerate([*states, states[-1]]):
        _land(spark.createDataFrame([state], MATCH_FEED), f"{work}/landing", f"part-{part}")
        alerts = change_alerts.stream_change_alerts(spark, f"{work}/landing", f"{work}/alerts", f"{work}/ckpt")
    assert [(r.fetch_id, r.old_score, r.new_score) for r in alerts.collect()] == [(5, "1-0", "2-0")]
