"""Column functions on small hand-built rows, including odd and malformed values."""

import datetime as dt

from pyspark.sql import functions as F

from pitchside.functions.rounding import round_exact
from pitchside.functions.results import result_from_winner
from pitchside.functions.text import crest_tag, strip_space
from pitchside.functions.timeparse import day_first_date, kickoff_instant, season_code, season_of_date, utc_wall_clock
from pitchside.sources.archive import division_label


def test_kickoff_texts_parse_to_the_same_instant_in_any_session_zone(spark):
    texts = ["2022-08-06T16:00:00+01:00", "2022-08-06T15:00:00Z", "2022-08-06 15:00:00", "junk", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = df.select(utc_wall_clock(kickoff_instant("t")).alias("k")).collect()
            got = [r["k"] for r in rows]
            want = dt.datetime(2022, 8, 6, 15, 0)
            assert got == [want, want, want, None, None, None], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_day_first_dates_with_two_and_four_digit_years(spark):
    cases = {
        "14/08/93": dt.date(1993, 8, 14),
        "05/08/22": dt.date(2022, 8, 5),
        "05/08/2022": dt.date(2022, 8, 5),
        "01/01/68": dt.date(2068, 1, 1),
        "01/01/69": dt.date(1969, 1, 1),
        "31/02/21": None,
        "": None,
        "2022-08-05": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "d string")
    got = {r["d"]: r["x"] for r in df.select("d", day_first_date("d").alias("x")).collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None


def test_season_of_date_and_season_code(spark):
    df = spark.createDataFrame(
        [(dt.date(2022, 7, 31),), (dt.date(2022, 8, 1),), (dt.date(2000, 1, 5),)], "d date"
    )
    rows = df.select(season_of_date("d").alias("s")).collect()
    assert [r["s"] for r in rows] == [2021, 2022, 1999]
    codes = spark.createDataFrame([(1999,), (2020,), (2009,)], "s int").select(season_code("s").alias("c"))
    assert [r["c"] for r in codes.collect()] == ["9900", "2021", "0910"]


def test_division_labels_match_whole_codes_only(spark):
    df = spark.createDataFrame([("E0",), ("E3",), ("E10",), ("KABC0",), ("e0",)], "d string")
    got = [r["l"] for r in df.select(division_label("d").alias("l")).collect()]
    assert got == ["Premier League", "League Two", "E10", "KABC0", "e0"]


def test_crest_tag_escapes_and_placeholder(spark):
    df = spark.createDataFrame([('https://x.test/a.png?s=30&v="1"<b>',), (None,)], "u string")
    got = [r["c"] for r in df.select(crest_tag("u").alias("c")).collect()]
    assert got[0] == '<img src="https://x.test/a.png?s=30&amp;v=&quot;1&quot;&lt;b&gt;" height="30" alt="logo">'
    assert got[1] == "-"


def test_strip_space_removes_surrounding_white_space_only(spark):
    df = spark.createDataFrame([("  Real  Merewood \t",), ("Zélholm ",), (None,)], "n string")
    got = [r["s"] for r in df.select(strip_space("n").alias("s")).collect()]
    assert got == ["Real  Merewood", "Zélholm", None]


def test_result_from_winner_flag(spark):
    df = spark.createDataFrame([("HOME_TEAM",), ("AWAY_TEAM",), ("DRAW",), ("home_team",), (None,)], "w string")
    rows = df.select(result_from_winner("w", "HOME").alias("h"), result_from_winner("w", "AWAY").alias("a"))
    assert [(r["h"], r["a"]) for r in rows.collect()] == [
        ("W", "L"), ("L", "W"), ("D", "D"), ("D", "D"), (None, None)
    ]


def test_rounding_works_on_the_exact_double(spark):
    df = spark.createDataFrame([(0.15, 1), (0.125, 2), (0.025, 2), (2.675, 2), (None, 2)], "x double, p int")
    got = [r["r"] for r in df.select(round_exact("x", 1).alias("r")).collect()]
    assert got[:2] == [round(0.15, 1), round(0.125, 1)]
    two = [r["r"] for r in df.select(round_exact("x", 2).alias("r")).collect()]
    assert two == [round(0.15, 2), 0.12, 0.03, 2.67, None]
    halves = spark.createDataFrame([(10.5,), (4.5,), (5.5,)], "x double").select(F.rint("x").alias("r"))
    assert [r["r"] for r in halves.collect()] == [10.0, 4.0, 6.0]
