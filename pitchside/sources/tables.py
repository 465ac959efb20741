"""Declared schemas of the landed tables and a reader that applies them.

Reading with a declared schema keeps the nested field types fixed across files
and lets Parquet prune unread nested fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _pair(t) -> StructType:
    return StructType([StructField("home", t), StructField("away", t)])


TEAM_REF = StructType([StructField("id", LongType()), StructField("short_name", StringType())])

MATCH_FEED = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("landed_at", TimestampType()),
        StructField("competition", StringType()),
        StructField("season", IntegerType()),
        StructField("id", LongType()),
        StructField("utc_date", StringType()),
        StructField("status", StringType()),
        StructField("matchday", IntegerType()),
        StructField("home_team", TEAM_REF),
        StructField("away_team", TEAM_REF),
        StructField(
            "score",
            StructType(
                [
                    StructField("winner", StringType()),
                    StructField("full_time", _pair(IntegerType())),
                    StructField("half_time", _pair(IntegerType())),
                ]
            ),
        ),
    ]
)

_ARCHIVE_STATS = ["HS", "AS", "HST", "AST", "HF", "AF", "HC", "AC", "HY", "AY", "HR", "AR"]

# Column names of the results archive, in the archive's own spelling.
ARCHIVE_COLUMNS = [
    "Div", "Date", "Time", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR",
    "HTHG", "HTAG", "HTR", "Referee", *_ARCHIVE_STATS,
]
_ARCHIVE_INT = {"FTHG", "FTAG", "HTHG", "HTAG", *_ARCHIVE_STATS}

RESULT_FILES = StructType(
    [StructField("source_file", StringType()), StructField("line_no", IntegerType())]
    + [
        StructField(c, IntegerType() if c in _ARCHIVE_INT else StringType())
        for c in ARCHIVE_COLUMNS
    ]
)

_TEAM_SIDE = StructType(
    [StructField("id", LongType()), StructField("name", StringType()), StructField("winner", BooleanType())]
)

FIXTURE = StructType(
    [
        StructField(
            "fixture",
            StructType(
                [
                    StructField("id", LongType()),
                    StructField("referee", StringType()),
                    StructField("timezone", StringType()),
                    StructField("date", StringType()),
                    StructField("timestamp", LongType()),
                    StructField(
                        "venue",
                        StructType(
                            [
                                StructField("id", LongType()),
                                StructField("name", StringType()),
                                StructField("city", StringType()),
                            ]
                        ),
                    ),
                    StructField(
                        "status",
                        StructType(
                            [
                                StructField("long", StringType()),
                                StructField("short", StringType()),
                                StructField("elapsed", IntegerType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
        StructField(
            "league",
            StructType(
                [
                    StructField("id", LongType()),
                    StructField("name", StringType()),
                    StructField("country", StringType()),
                    StructField("season", IntegerType()),
                    StructField("round", StringType()),
                ]
            ),
        ),
        StructField("teams", StructType([StructField("home", _TEAM_SIDE), StructField("away", _TEAM_SIDE)])),
        StructField("goals", _pair(IntegerType())),
        StructField(
            "score",
            StructType(
                [StructField("halftime", _pair(IntegerType())), StructField("fulltime", _pair(IntegerType()))]
            ),
        ),
    ]
)

FIXTURE_PAGES = StructType(
    [
        StructField("league_id", LongType()),
        StructField("season", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("get", StringType()),
        StructField("errors", ArrayType(StringType())),
        StructField("results", LongType()),
        StructField("response", ArrayType(FIXTURE)),
    ]
)

COMPETITIONS = StructType(
    [
        StructField("competition_id", LongType()),
        StructField("season_id", LongType()),
        StructField("competition_code", StringType()),
        StructField("country_name", StringType()),
        StructField("competition_name", StringType()),
        StructField("competition_gender", StringType()),
        StructField("season_name", StringType()),
        StructField("match_updated", TimestampType()),
        StructField("match_available", TimestampType()),
    ]
)

CLUB_ALIASES = StructType([StructField("name", StringType()), StructField("alias", StringType())])
CRESTS = StructType([StructField("team", StringType()), StructField("url", StringType())])

SCHEMAS = {
    "match_feed": MATCH_FEED,
    "result_files": RESULT_FILES,
    "fixture_pages": FIXTURE_PAGES,
    "competitions": COMPETITIONS,
    "club_aliases": CLUB_ALIASES,
    "crests": CRESTS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
