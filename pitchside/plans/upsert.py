"""Keep a stored matches table current by merging landed feed batches by match id.

Layout under the table folder:

* ``matches/version=..`` holds the merged rows of the tables (K) a batch touched,
  written in full before the batch commits. A version has a few large files, however
  many tables it covers;
* ``_commits/`` holds one small JSON record per committed batch and K.

The current table is, for each K, its rows in the newest committed
version that lists it. A batch only rewrites the K it touches. A version
without a commit record is ignored, so a stop at any point loses nothing, and
a committed batch id is never applied twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pitchside.plans.writes import computed_once
from pitchside.rules import K
from pitchside.sources.feed import MATCH_COLUMNS, MATCHES_DDL, apply_aliases, latest_feed_states, latest_state

STORED_DDL = MATCHES_DDL + ", fetched_at timestamp, fetch_id bigint"
STORED_COLUMNS = [*MATCH_COLUMNS, "fetched_at", "fetch_id"]
_COMMITS_DDL = "batch_id bigint, version string, competition string, season int"


def _commits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Commit records (batch_id, version, competition, season)."""
    try:
        return spark.read.schema(_COMMITS_DDL).json(f"{table_dir}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _COMMITS_DDL)


def touched_tables(spark: SparkSession, table_dir: str, batch_id: int) -> DataFrame:
    """The tables (K) that a committed batch rewrote, also those it left without matches."""
    return _commits(spark, table_dir).where(F.col("batch_id") == batch_id).select(*K).distinct()


def newest_batches(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame:
    """For each of the `keys`, the newest committed `batch_id` that touched it, and its `version`."""
    newest = F.max(F.struct("batch_id", "version")).alias("newest")
    return _commits(spark, table_dir).groupBy(*keys).agg(newest).select(*keys, "newest.*")


def _current(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each K, its rows in the newest committed version that lists it.

    One scan over the versions still in use, of which there are at most as many
    as tables; their names are all that reaches the driver.
    """
    listed = newest_batches(spark, table_dir, list(K))
    versions = [r["version"] for r in listed.select("version").distinct().collect()]
    if not versions:
        return spark.createDataFrame([], STORED_DDL).select(*STORED_COLUMNS)
    base = f"{table_dir}/matches"
    stored = (
        spark.read.schema(STORED_DDL + ", version string")
        .option("basePath", base)
        .parquet(*[f"{base}/version={v}" for v in sorted(versions)])
    )
    return stored.join(listed, ["version", *K], "left_semi").select(*STORED_COLUMNS)


def read_stored(spark: SparkSession, table_dir: str, with_version: bool = False) -> DataFrame:
    """The stored matches table as of the last committed batch."""
    return _current(spark, table_dir).select(*(STORED_COLUMNS if with_version else MATCH_COLUMNS))


def merge_batch(spark: SparkSession, table_dir: str, batch_id: int, feed_rows: DataFrame, aliases: DataFrame) -> bool:
    """Merge one landed batch into the stored table; False if it was already committed.

    A batch row replaces the stored row of its match only with a greater
    (fetched_at, fetch_id), so a late file never overwrites a newer state. A match
    that moved to another competition or season leaves the table it was stored in.
    """
    if not touched_tables(spark, table_dir, batch_id).isEmpty():
        return False
    states = latest_feed_states(feed_rows, keep_version=True)
    incoming = computed_once(apply_aliases(states, aliases, ["home_team", "away_team"]), "incoming")
    stored = _current(spark, table_dir)
    held = stored.join(incoming.select("match_id"), "match_id", "left_semi").select(*K)
    touched = computed_once(incoming.select(*K).union(held).distinct(), "touched")
    before = stored.join(touched, list(K), "left_semi")
    merged = latest_state(before.unionByName(incoming.select(*STORED_COLUMNS)), keep_version=True)
    version = f"v-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    merged.write.mode("errorifexists").parquet(f"{table_dir}/matches/version={version}")
    (
        touched.select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(version).alias("version"), *K)
        .coalesce(1)
        .write.mode("append")
        .json(f"{table_dir}/_commits")
    )
    return True


def landing_batches(feed: DataFrame, batches: int) -> list[tuple[object, object]]:
    """Landing-time boundaries splitting the feed into about `batches` batches.

    Boundaries are approximate quantiles of landed_at; only the boundary values
    reach the driver.
    """
    micros = feed.select(F.unix_micros("landed_at").cast("double").alias("t"))
    qs = micros.approxQuantile("t", [i / batches for i in range(1, batches)], 0.001)
    edges = sorted(set(int(q) for q in qs))
    return list(zip([None, *edges], [*edges, None]))


def upsert_in_batches(
    spark: SparkSession, table_dir: str, feed: DataFrame, aliases: DataFrame, batches: int = 6
) -> DataFrame:
    """Feed the landed rows in landing-time batches through merge_batch; return the table."""
    for i, (lo, hi) in enumerate(landing_batches(feed, batches)):
        t = F.unix_micros("landed_at")
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t >= lo)
        if hi is not None:
            cond = cond & (t < hi)
        merge_batch(spark, table_dir, i, feed.where(cond), aliases)
    return read_stored(spark, table_dir)
