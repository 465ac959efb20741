"""Runnable jobs: each takes a SparkSession and the folder holding the landed
tables (`<folder>/<table>.parquet`) and returns the job's result DataFrame.

Jobs that must write (snapshots, exports, dated reports, upserts) return what they
wrote, read back. Dated reports go to the folder `output`; without one, and for the
other jobs, that is a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import approx as _approx
from pitchside.operators import archive_stats as _arch
from pitchside.operators import backfill as _backfill
from pitchside.operators import context as _context
from pitchside.operators import forecast as _forecast
from pitchside.operators import headtohead as _h2h
from pitchside.operators import history as _hist
from pitchside.operators import naming as _naming
from pitchside.operators import ratings as _ratings
from pitchside.operators import runs as _runs
from pitchside.operators import schedule as _sched
from pitchside.operators import table as _table
from pitchside.operators.reshape import TEAM_MATCH_COLUMNS, team_matches as _team_matches
from pitchside.plans import report as _report
from pitchside.plans import upsert as _upsert
from pitchside.plans import writes as _writes
from pitchside.rules import K
from pitchside.session import checkpoint_dir, scratch_dir
from pitchside.sources import archive as _archive
from pitchside.sources import catalogue as _cat
from pitchside.sources import feed as _feed
from pitchside.sources import fixtures as _fix
from pitchside.sources.tables import read_table

# Default parameters of the parameterised jobs.
FOCUS_CLUB = "Real Merewood"
MAIN_LEAGUE = "TPL"
AS_OF_MATCHDAY = 10
CATALOGUE_COMPETITION_ID = 2
CATALOGUE_SEASON_ID = 20231

LOG = logging.getLogger("pitchside.jobs")

STANDINGS_DDL = (
    "competition string, season int, team string, played bigint, won bigint, drawn bigint, "
    "lost bigint, goals_for bigint, goals_against bigint, goal_diff bigint, points bigint, position int"
)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _matches(spark: SparkSession, folder: str) -> DataFrame:
    return _feed.current_matches(_t(spark, folder, "match_feed"), _t(spark, folder, "club_aliases"))


def _of(competition: str | None, season: int | None) -> list[Column]:
    """Conditions for one competition, one season or both."""
    chosen = {"competition": competition, "season": season}
    return [F.col(c) == v for c, v in chosen.items() if v is not None]


def _seen_in(feed: DataFrame, competition: str | None, season: int | None) -> DataFrame:
    """The feed's rows of matches that were ever seen there; a match may have moved away since."""
    seen = feed
    for condition in _of(competition, season):
        seen = seen.where(condition)
    return feed if seen is feed else feed.join(seen.select("id").distinct(), "id", "left_semi")


def _matches_of(spark: SparkSession, folder: str, competition: str | None, season: int | None) -> DataFrame:
    """Current matches, or only those of one competition, one season or both."""
    feed = _seen_in(_t(spark, folder, "match_feed"), competition, season)
    found = _feed.current_matches(feed, _t(spark, folder, "club_aliases"))
    for condition in _of(competition, season):
        found = found.where(condition)
    return found


def _shared_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Current matches materialised once in the shared checkpoint folder.

    For jobs that read the matches in several branches: each branch would
    otherwise repeat the reduction of the landed feed, because the branches
    prune different columns and their plans cannot share an exchange.
    """
    checkpoint_dir(spark)
    return _matches(spark, folder).checkpoint(eager=True)


def _tm(spark: SparkSession, folder: str) -> DataFrame:
    return _team_matches(_feed.finished(_matches(spark, folder)))


def _summary(spark: SparkSession, folder: str, focus: str | None = None) -> DataFrame:
    return _table.team_summary(_tm(spark, folder), focus=focus)


# Main feed: current matches and landing


def current_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Current matches, written partitioned by (competition, season) and read back."""
    path = scratch_dir(spark, "matches")
    _writes.write_snapshot(_matches(spark, folder), path)
    return spark.read.schema(_feed.MATCHES_DDL).parquet(path).select(*_feed.MATCH_COLUMNS)


def matches_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored matches table after merging landed batches by match id."""
    path = scratch_dir(spark, "upsert")
    return _upsert.upsert_in_batches(
        spark, path, _t(spark, folder, "match_feed"), _t(spark, folder, "club_aliases"), batches=6
    )


def feed_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed match object of the main feed as flat typed columns."""
    return _feed.flatten_feed(_t(spark, folder, "match_feed"))


def kickoff_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct kickoff text and its zone-free UTC wall-clock time."""
    return _hist.kickoff_parse(_t(spark, folder, "match_feed"))


def alias_clubs(spark: SparkSession, folder: str) -> DataFrame:
    """Every club name of the feed (stripped) and the name it is displayed as."""
    return _feed.club_names(_t(spark, folder, "match_feed"), _t(spark, folder, "club_aliases"))


# Standings family


def team_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Two team rows per finished match, from each club's side."""
    return _tm(spark, folder).select(*TEAM_MATCH_COLUMNS)


def standings(spark: SparkSession, folder: str) -> DataFrame:
    """League table of every competition and season."""
    return _table.standings(_tm(spark, folder))


def per_game_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Win rate and per-game goals, goal difference and points of every club."""
    return _table.per_game_rates(_summary(spark, folder))


def venue_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away matches, points and points per game of every club."""
    return _table.venue_splits(_summary(spark, folder))


def clean_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Matches without a goal conceded, per club and table."""
    return _table.clean_sheets(_summary(spark, folder))


def season_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum reachable and projected points of every club."""
    return _table.projection_from_summary(_table.season_summary(_matches(spark, folder)))


def recent_form(spark: SparkSession, folder: str) -> DataFrame:
    """The last five results as text, oldest first and newest first."""
    return _summary(spark, folder).select(*K, "team", "form", "form_newest_first")


def form_slots(spark: SparkSession, folder: str) -> DataFrame:
    """The last five results as single slots and the share of their points won."""
    return _summary(spark, folder).select(*K, "team", "f5", "f4", "f3", "f2", "f1", "form_share")


def unbeaten_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Longest and current unbeaten runs of every club per table."""
    return _summary(spark, folder).select(*K, "team", "longest_unbeaten", "current_unbeaten")


def position_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Position before the latest round and the movement marker."""
    return _table.season_summary(_matches(spark, folder)).select(
        *K, "team", "position", "latest_matchday", "previous_points", "previous_goal_diff",
        "previous_position", "movement",
    )


def result_from_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Each side's result of finished matches read from the winner flag."""
    return _sched.result_from_winner(_matches(spark, folder))


def standings_as_of(spark: SparkSession, folder: str, n: int = AS_OF_MATCHDAY) -> DataFrame:
    """Table of every competition and season after a matchday, roster included."""
    m = _shared_matches(spark, folder)
    return _table.standings_as_of(_team_matches(_feed.finished(m)), _table.roster(m), n)


def head_to_head(spark: SparkSession, folder: str, focus: str = FOCUS_CLUB) -> DataFrame:
    """Points the focus club took from each opponent it met, per table."""
    return _h2h.head_to_head(_tm(spark, folder), focus)


def focus_scores(spark: SparkSession, folder: str, focus: str = FOCUS_CLUB) -> DataFrame:
    """Scorelines of each club's earliest meetings with the focus club, by venue."""
    return _h2h.focus_scores(_summary(spark, folder, focus), focus)


def next_fixture(spark: SparkSession, folder: str) -> DataFrame:
    """Each club's next scheduled match and its label."""
    return _sched.next_fixture(_matches(spark, folder))


def latest_matchday(spark: SparkSession, folder: str) -> DataFrame:
    """The latest round played per table, with finished and scheduled counts."""
    return _table.latest_matchdays(_matches(spark, folder))


def crest_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each table row's crest URL and escaped image tag."""
    return _report.crest_lookup(standings(spark, folder), _t(spark, folder, "crests"))


def alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """A short, unique display name for every club of a competition."""
    return _naming.alias_suggestions(_t(spark, folder, "match_feed"))


def distinct_clubs(spark: SparkSession, folder: str) -> DataFrame:
    """Clubs per table and the number of current matches each appears in."""
    return _table.roster(_matches(spark, folder))


def latest_matches(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The twenty most recent finished matches of each table, newest first."""
    return _sched.latest_matches(_feed.finished(_matches(spark, folder)), k)


def league_report(
    spark: SparkSession,
    folder: str,
    focus: str = FOCUS_CLUB,
    competition: str | None = None,
    season: int | None = None,
    output: str | None = None,
    run_date: str | None = None,
) -> DataFrame:
    """The report of every table, or of a chosen one; also written as run-dated HTML documents.

    The report is computed once, stored, and read for the documents and the result.
    """
    report = _stored_report(spark, folder, focus, competition, season)
    _report.write_report_html(
        _report.report_html(report), output or scratch_dir(spark, "html"), run_date or _dt.date.today().isoformat()
    )
    return report


def _stored_report(
    spark: SparkSession, folder: str, focus: str, competition: str | None, season: int | None
) -> DataFrame:
    path = scratch_dir(spark, "report")
    matches = _matches_of(spark, folder, competition, season)
    _report.league_report(matches, _t(spark, folder, "crests"), focus).write.parquet(path)
    return spark.read.parquet(path).select(*_report.REPORT_COLUMNS)


def report_html(
    spark: SparkSession,
    folder: str,
    focus: str | None = None,
    competition: str | None = None,
    season: int | None = None,
    output: str | None = None,
    run_date: str | None = None,
) -> DataFrame:
    """The league report as people read it: one HTML document per table, also written run-dated.

    The default focus club is the first by name in the main league's standings.
    """
    if focus is None:
        main = _tm(spark, folder).where(F.col("competition") == MAIN_LEAGUE)
        focus = main.agg(F.min("team")).first()[0] or ""
    documents = _report.report_html(_stored_report(spark, folder, focus, competition, season))
    _report.write_report_html(
        documents, output or scratch_dir(spark, "html"), run_date or _dt.date.today().isoformat()
    )
    return documents


def dated_report_write(
    spark: SparkSession, folder: str, run_date: str | None = None, output: str | None = None
) -> DataFrame:
    """Standings written under the run date; a rerun replaces only its own date.

    Returns the rows of all dates in the folder `output`.
    """
    path = output or scratch_dir(spark, "dated")
    _writes.write_dated(standings(spark, folder), path, run_date or _dt.date.today().isoformat())
    return _writes.read_dated(spark, path, STANDINGS_DDL).select("run_date", *_table.STANDINGS_COLUMNS)


def report_backfill(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_date: str | None = None,
    competition: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """The dated tables of all past run dates, each from what had landed by that day.

    `run_date` rebuilds one date alone, `competition` and `season` those tables alone;
    everything else in the folder `output` stays. Returns the rows of the whole folder.
    """
    path = output or scratch_dir(spark, "backfill")
    feed = _t(spark, folder, "match_feed")
    if run_date is not None:
        feed = feed.where(F.to_date("landed_at") <= F.lit(run_date).cast("date"))
    tables = _backfill.standings_every_day(_seen_in(feed, competition, season), _t(spark, folder, "club_aliases"))
    wanted = _of(competition, season) + ([] if run_date is None else [F.col("run_date") == F.lit(run_date).cast("date")])
    for condition in wanted:
        tables = tables.where(condition)
    _writes.write_dates(tables, path, STANDINGS_DDL, _of(competition, season))
    return _writes.read_dated(spark, path, STANDINGS_DDL).select("run_date", *_table.STANDINGS_COLUMNS)


def focus_table_as_of(
    spark: SparkSession, folder: str, n: int = AS_OF_MATCHDAY, focus: str = FOCUS_CLUB
) -> DataFrame:
    """Table after a matchday for a focus club, with rounded rates and its record."""
    return _report.focus_table_as_of(_shared_matches(spark, folder), n, focus)


def snapshot_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Standings stored partitioned by competition and season and read back."""
    path = scratch_dir(spark, "snapshot")
    _writes.write_snapshot(standings(spark, folder), path)
    return _writes.read_snapshot(spark, path, STANDINGS_DDL, _table.STANDINGS_COLUMNS)


def standings_every_matchday(spark: SparkSession, folder: str) -> DataFrame:
    """The table of every competition and season after each matchday."""
    m = _shared_matches(spark, folder)
    return _table.standings_every_matchday(
        _team_matches(_feed.finished(m)), _table.roster(m), _table.latest_matchdays(m)
    )


def title_clinch(spark: SparkSession, folder: str) -> DataFrame:
    """Matchday after which each complete season's champion could not be caught."""
    m = _shared_matches(spark, folder)
    tm = _team_matches(_feed.finished(m))
    latest = _table.latest_matchdays(m)
    clubs = _table.roster(m)
    return _table.title_clinch(
        _table.standings(tm),
        _table.standings_every_matchday(tm, clubs, latest),
        _table.roster_sizes(m),
        latest.select(*K, "finished"),
    )


def points_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each club's points gap to the leader and to the club above."""
    return _table.points_gaps(standings(spark, folder))


def all_time_table(spark: SparkSession, folder: str) -> DataFrame:
    """All-time table per competition, summed over every season's table."""
    return _table.all_time_table(standings(spark, folder))


def season_over_season(spark: SparkSession, folder: str) -> DataFrame:
    """Each club's points and position against its previous season."""
    return _table.season_over_season(standings(spark, folder))


def home_advantage(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of home wins, draws and away wins and goals per match, per table."""
    return _sched.home_advantage(_feed.finished(_matches(spark, folder)))


def scoreline_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each final scoreline occurs per competition."""
    return _sched.scoreline_counts(_feed.finished(_matches(spark, folder)))


def biggest_wins(spark: SparkSession, folder: str) -> DataFrame:
    """The five widest winning margins of each table."""
    return _sched.biggest_wins(_feed.finished(_matches(spark, folder)))


def form_table(spark: SparkSession, folder: str, last: int = 6) -> DataFrame:
    """The table over each club's last six finished matches of every season."""
    return _table.form_table(_tm(spark, folder), last)


def match_context(spark: SparkSession, folder: str) -> DataFrame:
    """Both clubs' position, points and form just before each kickoff."""
    return _context.match_context(_shared_matches(spark, folder))


def fixture_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Mean current position and points rate of each club's remaining opponents."""
    m = _shared_matches(spark, folder)
    return _sched.fixture_difficulty(m, _table.standings(_team_matches(_feed.finished(m))))


def head_to_head_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """All-time record of every club against every opponent, per competition."""
    return _h2h.head_to_head_all_pairs(_tm(spark, folder))


def unbeaten_run_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbeaten run of every club across seasons, with its span."""
    return _runs.unbeaten_run_spans(_tm(spark, folder))


def congested_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Spells in which a club plays again and again within four days."""
    return _runs.congested_spells(_matches(spark, folder))


def rearranged_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Matches overtaken by a later round that kicked off earlier."""
    return _sched.rearranged_matches(_shared_matches(spark, folder))


def schedule_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Double round robin checks per table."""
    m = _shared_matches(spark, folder)
    return _sched.schedule_integrity(m, _table.roster_sizes(m))


def catalogue_latest_matches(
    spark: SparkSession,
    folder: str,
    competition_id: int = CATALOGUE_COMPETITION_ID,
    season_id: int = CATALOGUE_SEASON_ID,
    k: int = 20,
) -> DataFrame:
    """Most recent finished matches of the table a catalogue entry names."""
    return _sched.catalogue_latest_matches(
        _t(spark, folder, "competitions"), _feed.finished(_matches(spark, folder)), competition_id, season_id, k
    )


# Feed history and monitoring


def kickoff_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Matches whose announced kickoff moved between feed snapshots."""
    return _hist.kickoff_changes(_t(spark, folder, "match_feed"))


def score_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Finished matches whose score changed between snapshots."""
    return _hist.score_corrections(_t(spark, folder, "match_feed"))


def match_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per change of a match's status, kickoff or score between snapshots."""
    return _hist.match_change_log(_t(spark, folder, "match_feed"))


def feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Load-quality counts of the landed feed per competition and season."""
    return _hist.feed_quality(_t(spark, folder, "match_feed"))


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How current and timely the landed feed is, per competition."""
    return _hist.feed_freshness(_t(spark, folder, "match_feed"))


# Results archive


def results_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines with the named columns typed and the date parsed."""
    return _archive.results_csv_scan(_t(spark, folder, "result_files"))


def archive_union(spark: SparkSession, folder: str) -> DataFrame:
    """All archive lines by column name, with competition and season from the file path."""
    return _archive.archive_union(_t(spark, folder, "result_files"))


def archive_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Archive files of a season range and set of divisions, with their line counts."""
    return _archive.archive_selection(_t(spark, folder, "result_files"))


def archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines as canonical matches, written with the quarantined lines beside them."""
    path = scratch_dir(spark, "archive")
    matches, quarantine = _archive.archive_ingest(_t(spark, folder, "result_files"))
    _writes.write_snapshot(matches, f"{path}/matches")
    quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
    ddl = (
        "competition string, season int, match_id bigint, kickoff timestamp, status string, "
        "home_team string, away_team string, home_goals int, away_goals int, winner string"
    )
    return spark.read.schema(ddl).parquet(f"{path}/matches").select(
        "competition", "season", "match_id", "kickoff", "status", "home_team", "away_team",
        "home_goals", "away_goals", "winner",
    )


def team_results(spark: SparkSession, folder: str) -> DataFrame:
    """Archive team rows, exported as CSV and a typed snapshot in date/referee order."""
    rows = _arch.team_results(_t(spark, folder, "result_files")).select(*_arch.TEAM_RESULT_COLUMNS)
    ordered = rows.orderBy(F.asc_nulls_last("match_date"), F.asc_nulls_last("referee"))
    path = scratch_dir(spark, "team-results")
    written = _writes.export_with_count(ordered, f"{path}/csv", f"{path}/parquet", "team_results")
    LOG.info("team_results: wrote %d rows to %s", written, path)
    return rows


def match_history(spark: SparkSession, folder: str) -> DataFrame:
    """Archive history rows, written in date-descending, id-ascending order."""
    rows = _arch.match_history(_t(spark, folder, "result_files"))
    path = scratch_dir(spark, "history")
    rows.orderBy(F.desc("match_date"), F.asc("match_id")).write.mode("overwrite").parquet(path)
    return rows


def fixture_export(spark: SparkSession, folder: str) -> DataFrame:
    """All fixture-feed fixtures exported as CSV and a typed snapshot."""
    rows = _fix.fixture_flatten(_t(spark, folder, "fixture_pages"))
    path = scratch_dir(spark, "fixtures")
    written = _writes.export_with_count(rows, f"{path}/csv", f"{path}/parquet", "fixture_export")
    LOG.info("fixture_export: wrote %d rows to %s", written, path)
    return rows


def mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Archive dates written day first with two- or four-digit years, parsed."""
    return _archive.mixed_dates(_t(spark, folder, "result_files"))


def season_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Season of each archive match from its date, and its archive season code."""
    return _archive.season_labels(_t(spark, folder, "result_files"))


def division_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Division codes with their names and line counts."""
    return _archive.division_labels(_t(spark, folder, "result_files"))


def chronological_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A dense, zero-based chronological match id over the whole archive."""
    return _archive.chronological_ids(_t(spark, folder, "result_files"))


def first_last_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """First and last five archive matches in chronological order."""
    return _archive.first_last_rows(_archive.chronological_ids(_t(spark, folder, "result_files")), n)


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive team rows written as CSV and read back with the declared schema."""
    rows = _arch.team_results(_t(spark, folder, "result_files")).select(*_arch.TEAM_RESULT_COLUMNS)
    path = scratch_dir(spark, "csv")
    _writes.write_csv(rows, path)
    return _writes.read_csv(spark, path, _arch.TEAM_RESULTS_DDL)


def referee_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Discipline and outcome profile of each referee per division and season."""
    return _arch.referee_summary(_t(spark, folder, "result_files"))


def archive_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Archive goals, cards and results by season, division and referee, with every subtotal."""
    return _arch.archive_totals(_t(spark, folder, "result_files"))


def team_match_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Season totals of match statistics for and against every archive club."""
    return _arch.team_match_stats(_t(spark, folder, "result_files"))


def half_time_turnarounds(spark: SparkSession, folder: str) -> DataFrame:
    """Archive matches where the side leading at half time did not win."""
    return _arch.half_time_turnarounds(_t(spark, folder, "result_files"))


def promotion_relegation(spark: SparkSession, folder: str) -> DataFrame:
    """Clubs that changed tier between consecutive archive seasons."""
    return _arch.promotion_relegation(_t(spark, folder, "result_files"))


# Second feed and catalogue


def fixture_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fixture of every fixture-feed response."""
    return _fix.fixture_flatten(_t(spark, folder, "fixture_pages"))


def fixture_envelope_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each fixture-feed response with its counts and verdict; failed ones are set aside."""
    pages = _t(spark, folder, "fixture_pages")
    _, aside = _fix.set_aside(pages)
    aside.write.mode("overwrite").parquet(scratch_dir(spark, "fixture-set-aside"))
    return _fix.envelope_verdict(pages)


def fixture_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every fixture from the newest usable response."""
    return _fix.fixture_latest(_t(spark, folder, "fixture_pages"))


def fixture_standings(spark: SparkSession, folder: str) -> DataFrame:
    """League tables of the fixture feed, keyed by league, season and club id."""
    return _fix.fixture_standings(_fix.fixture_latest(_t(spark, folder, "fixture_pages")))


def catalogue_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One catalogue row per country and competition name, the smallest ids kept."""
    return _cat.catalogue_dedup(_t(spark, folder, "competitions"))


def jdbc_scan(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """Load the catalogue into an embedded in-memory database, then read it in parallel."""
    import uuid

    url = f"jdbc:derby:memory:pitchside{uuid.uuid4().hex[:8]};create=true"
    table = "COMPETITIONS"
    _cat.write_jdbc_table(_t(spark, folder, "competitions"), url, table)
    df = _cat.read_jdbc_table(spark, url, table, "competition_id", num_partitions=4, limit=limit)
    return df.select(*[F.col(c) for c in _cat.CATALOGUE_COLUMNS])


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row, distinct-row and fixture counts of every landed table, as a load check."""
    names = ["match_feed", "result_files", "fixture_pages", "competitions", "club_aliases", "crests"]
    return _writes.row_counts({n: _t(spark, folder, n) for n in names})


# Ratings and approximate aggregates


def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Elo rating of every club per competition after all its finished matches."""
    return _ratings.elo_ratings(_feed.finished(_matches(spark, folder)))


def colley_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Colley ratings per table from wins, draws and losses."""
    return _ratings.colley_ratings(_tm(spark, folder))


def poisson_strengths(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum-likelihood attack and defence strengths per table."""
    m = _feed.finished(_matches(spark, folder))
    return _ratings.poisson_strengths(m, _table.standings(_team_matches(m)))


def result_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Chances of home win, draw and away win of every match, learned from earlier matches only."""
    return _forecast.result_forecast(_shared_matches(spark, folder))


def season_simulation(spark: SparkSession, folder: str) -> DataFrame:
    """The chance of every club to finish in each position of each unfinished season."""
    return _forecast.season_simulation(_shared_matches(spark, folder))


def approx_distinct_clubs(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate count of distinct clubs per competition (HyperLogLog sketch)."""
    return _approx.approx_distinct_clubs(_t(spark, folder, "match_feed"))


def approx_goal_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of goals per finished match, per competition."""
    return _approx.approx_goal_quantiles(_feed.finished(_matches(spark, folder)))


def approx_referee_load(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate count of distinct referees per archive division and season."""
    return _approx.approx_referee_load(_t(spark, folder, "result_files"))

