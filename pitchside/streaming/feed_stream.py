"""Continuous jobs over landed feed files.

The feed lands as Parquet files; a file stream source reads them oldest first.
Every job is a `foreachBatch` sink whose work for a micro-batch is keyed by
the batch id and idempotent, so Spark's checkpointed offsets plus the sink's
own commit records give exactly-once results across restarts. Lateness never
drops a row: the current state of a match is decided by its (fetched_at,
fetch_id) version, not by arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pitchside.operators.reshape import team_matches
from pitchside.operators.table import STANDINGS_COLUMNS, standings
from pitchside.plans.upsert import merge_batch, newest_batches, read_stored, touched_tables
from pitchside.rules import K
from pitchside.functions.timeparse import utc_wall_clock
from pitchside.sources.feed import FINISHED_MATCHES_SQL, finished
from pitchside.sources.tables import MATCH_FEED


def feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The landed feed as a stream, with its declared nested schema."""
    return (
        spark.readStream.schema(MATCH_FEED)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _run(stream: DataFrame, handler, checkpoint: str, until_caught_up: bool = True) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()


def stream_current_matches(
    spark: SparkSession, landing_dir: str, aliases: DataFrame, table_dir: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Upsert every micro-batch into the stored matches table; return the table.

    With `availableNow` the query processes everything landed so far and stops;
    a scheduler reruns it (or it runs continuously) and it resumes from the
    checkpoint.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, table_dir, int(batch_id), batch, aliases)

    _run(feed_stream(spark, landing_dir, files_per_batch), handle, checkpoint)
    return read_stored(spark, table_dir)


def _write_revised(results: DataFrame, folder: str, batch_id: int) -> None:
    """Store a batch's results of the keys it changed; a rerun of the batch replaces them."""
    (
        results.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(folder)
    )


def _read_revised(spark: SparkSession, folder: str, ddl: str, table_dir: str, keys: list[str]) -> DataFrame:
    """For each key, its results as of the newest batch that changed it, none if that batch left it without any."""
    newest = newest_batches(spark, table_dir, keys).drop("version")
    batches = [r["batch_id"] for r in newest.select("batch_id").distinct().collect()]
    try:
        stored = spark.read.schema(f"{ddl}, batch_id bigint").parquet(folder)
    except AnalysisException as error:
        # No batch has had a result yet.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)
    return stored.where(F.col("batch_id").isin(batches)).join(newest, [*keys, "batch_id"], "left_semi").drop("batch_id")


def stream_standings(
    spark: SparkSession,
    landing_dir: str,
    aliases: DataFrame,
    table_dir: str,
    standings_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep every league table current; each batch rewrites only the tables it changed.

    The stored matches hold each match's latest state, so a corrected or late
    result replaces the earlier one and a match no longer finished drops out.
    The revised tables are stored by batch, and a table is read from the last batch that changed it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, table_dir, int(batch_id), batch, aliases)
        changed = touched_tables(spark, table_dir, int(batch_id))
        matches = read_stored(spark, table_dir).join(changed, list(K), "left_semi")
        _write_revised(standings(team_matches(finished(matches))), standings_dir, int(batch_id))

    _run(feed_stream(spark, landing_dir, files_per_batch), handle, checkpoint)
    ddl = (
        "competition string, season int, team string, played bigint, won bigint, drawn bigint, "
        "lost bigint, goals_for bigint, goals_against bigint, goal_diff bigint, points bigint, position int"
    )
    return _read_revised(spark, standings_dir, ddl, table_dir, list(K)).select(*STANDINGS_COLUMNS)


def daily_goals(matches: DataFrame) -> DataFrame:
    """Finished matches and goals per competition and UTC kickoff day."""
    f = finished(matches).where(F.col("kickoff").isNotNull())
    day = utc_wall_clock("kickoff").cast("date")
    return f.groupBy("competition", day.alias("day")).agg(
        F.count(F.lit(1)).alias("matches"), F.sum(F.col("home_goals") + F.col("away_goals")).cast("long").alias("goals")
    )


def stream_daily_goals(
    spark: SparkSession,
    landing_dir: str,
    aliases: DataFrame,
    table_dir: str,
    goals_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Goals per competition and kickoff day, revised for the competitions a batch touched."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, table_dir, int(batch_id), batch, aliases)
        changed = touched_tables(spark, table_dir, int(batch_id)).select("competition").distinct()
        matches = read_stored(spark, table_dir).join(changed, "competition", "left_semi")
        _write_revised(daily_goals(matches), goals_dir, int(batch_id))

    _run(feed_stream(spark, landing_dir, files_per_batch), handle, checkpoint)
    ddl = "competition string, day date, matches bigint, goals bigint"
    return _read_revised(spark, goals_dir, ddl, table_dir, ["competition"])


_LATE_MICROS = 24 * 3600 * 1_000_000


def stream_feed_monitor(
    spark: SparkSession, landing_dir: str, partials_dir: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Files, rows and late files per competition and landing hour.

    Each micro-batch writes its partial counts per (competition, hour, fetch)
    into its own batch partition (overwritten on a rerun of the same batch);
    the monitor view sums them, counting a fetch once however often it landed.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lag = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
        partial = batch.groupBy(
            "competition", F.window("landed_at", "1 hour").start.alias("window_start"), "fetch_id"
        ).agg(F.count(F.lit(1)).alias("rows"), F.max(lag > F.lit(_LATE_MICROS)).alias("late"))
        (
            partial.withColumn("batch_id", F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(partials_dir)
        )

    _run(feed_stream(spark, landing_dir, files_per_batch), handle, checkpoint)
    return feed_monitor_view(spark, partials_dir)


def feed_monitor_view(spark: SparkSession, partials_dir: str) -> DataFrame:
    try:
        p = spark.read.schema(
            "competition string, window_start timestamp, fetch_id bigint, rows bigint, late boolean, batch_id bigint"
        ).parquet(partials_dir)
    except AnalysisException:
        return spark.createDataFrame(
            [], "competition string, window_start timestamp, files bigint, rows bigint, late_files bigint"
        )
    per_fetch = p.groupBy("competition", "window_start", "fetch_id").agg(
        F.sum("rows").alias("rows"), F.max("late").alias("late")
    )
    return per_fetch.groupBy("competition", "window_start").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").cast("long").alias("rows"),
        F.count_if("late").alias("late_files"),
    )


# Reference SQL (DuckDB, session zone UTC) of the final results of the streaming jobs.

DAILY_GOALS_SQL = f"""
SELECT competition, CAST(kickoff AS DATE) AS day, count(*) AS matches,
       sum(home_goals + away_goals) AS goals
FROM ({FINISHED_MATCHES_SQL}) f WHERE kickoff IS NOT NULL GROUP BY ALL
"""

FEED_MONITOR_SQL = """
SELECT competition, time_bucket(INTERVAL 1 HOUR, landed_at) AS window_start,
       count(DISTINCT fetch_id) AS files, count(*) AS rows,
       count(DISTINCT CASE WHEN landed_at - fetched_at > INTERVAL 24 HOUR THEN fetch_id END)
         AS late_files
FROM match_feed GROUP BY ALL
"""
