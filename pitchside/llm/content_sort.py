"""Exact duplicates found by sorting texts.

Texts are range-partitioned by their first characters and a hash, at splitters that
Spark samples, and sorted inside each partition, so that equal texts stand side by
side. Neighbours are compared in full, and of each run of equal texts one row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.batches import written

# White space that doesn't tell texts apart.
IGNORED = " \t\n\x0b\f\r"
# Characters that lead the sort key: splitters stay short, however long the texts are.
LEADING = 32
# A text with more rows is sorted in several parts, which later meet as one row each.
PART_ROWS = 1_000
# At most so many texts are that frequent: with more rows, parts grow instead.
SPLIT_TEXTS = 100_000


def _best(*more: Column) -> Column:
    """Orders equal texts: the longest original first, then the smallest id; rows without an id last."""
    return F.struct((-F.col("n_chars")).alias("n"), F.col("id").isNull().alias("lost"), "id", *more)


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's group of equal texts: the id that stays, the group's size, and whether this row stays.

    Texts are equal if they are identical without white space; null counts as empty, and
    all empty texts are one group. The row with the longest original text stays, of these
    the one with the smallest id; of repeated rows exactly one. Rows without an id stay
    only in groups without any id. `text_sha256` is the digest of the compared text.
    An empty table gives an empty one; other columns play no part.
    """
    content = F.translate(F.coalesce(F.col(f"`{text}`"), F.lit("")), IGNORED, "")
    rows = docs.select(
        F.col(f"`{doc_id}`").alias("id"), F.coalesce(F.length(f"`{text}`"), F.lit(0)).alias("n_chars"), content.alias("content")
    ).withColumn("hash", F.xxhash64("content"))

    counts = rows.groupBy("hash").count()
    total = docs.count()
    part_rows = max(PART_ROWS, total // SPLIT_TEXTS)
    # Fewer than `SPLIT_TEXTS` rows, by their limit.
    frequent = counts.filter(F.col("count") > part_rows).withColumn("parts", F.ceil(F.col("count") / part_rows))
    part = F.coalesce(F.pmod(F.xxhash64("id"), "parts"), F.lit(0)).alias("part")
    dealt = rows.join(F.broadcast(frequent.select("hash", "parts")), "hash", "left")
    dealt = dealt.select("*", part, F.left("content", F.lit(LEADING)).alias("start"))

    # The window needs no further shuffle: rows with one key lie in one range.
    key = ["start", "hash", "part"]
    equal = Window.partitionBy(*key, "content")
    ordered = equal.orderBy(_best())
    compared = dealt.repartitionByRange(*key).select(
        "id",
        F.sha2("content", 256).alias("text_sha256"),
        F.when(F.col("parts").isNotNull(), F.col("part")).alias("part"),
        F.first(_best("part")).over(ordered).alias("best"),
        F.count("*").over(equal).alias("rows"),
        (F.row_number().over(ordered) == 1).alias("first"),
    )
    compared = written(compared, "compared-texts")

    # Frequent texts: the parts' own winners and sizes are put together.
    parts = compared.filter("part is not null").groupBy("text_sha256")
    whole = parts.agg(F.min("best").alias("whole_best"), F.count("*").alias("whole_rows"))
    best = F.coalesce("whole_best", "best")
    return compared.join(F.broadcast(whole), "text_sha256", "left").select(
        F.col("id").alias(doc_id),
        best["id"].alias("keep_id"),
        F.coalesce("whole_rows", "rows").alias("group_size"),
        (F.col("first") & (F.col("part").isNull() | (F.col("part") == best["part"]))).alias("kept"),
        "text_sha256",
    )


def distinct_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))
