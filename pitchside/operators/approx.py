"""Approximate aggregates for very large inputs: sketches merge map-side in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.text import strip_space
from pitchside.sources.archive import distinct_lines, path_competition, path_season

# Relative standard deviation of the HyperLogLog++ sketch: well inside a 5% bound.
DISTINCT_RSD = 0.01
# Rank error of percentile_approx is at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_clubs(feed: DataFrame) -> DataFrame:
    names = feed.select(
        "competition",
        F.explode(F.array(strip_space("home_team.short_name"), strip_space("away_team.short_name"))).alias("name"),
    )
    return names.groupBy("competition").agg(
        F.approx_count_distinct("name", DISTINCT_RSD).cast("double").alias("clubs_estimate")
    )


def approx_goal_quantiles(finished_matches: DataFrame) -> DataFrame:
    goals = (F.col("home_goals") + F.col("away_goals")).alias("x")
    q = finished_matches.select("competition", goals).groupBy("competition").agg(
        F.count(F.lit(1)).alias("matches"),
        F.percentile_approx("x", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select(
        "competition",
        "matches",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
    )


def approx_referee_load(lines: DataFrame) -> DataFrame:
    d = distinct_lines(lines).select(
        path_competition().alias("competition"), path_season().alias("season"), strip_space("Referee").alias("ref")
    )
    return d.groupBy("competition", "season").agg(
        F.approx_count_distinct("ref", DISTINCT_RSD).cast("double").alias("referees_estimate")
    )
