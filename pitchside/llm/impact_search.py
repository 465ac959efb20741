"""Ranked lexical search as a search for the largest inner products.

A document is a vector with an impact for each term, a search item one with a weight
for each of its terms; a score is their inner product. Documents are ordered by the
length of their vectors and cut into buckets. An item passes over every bucket whose
longest vector can't reach its tenth best score so far, by the Cauchy-Schwarz
inequality. In other buckets the coordinates of its weightiest terms, and the length
that is left beside them, bound each document's score. What survives is scored exactly,
in integers.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.batches import small_batches, written

BEST = 10
# Items that are searched together, about; more items take further passes over the documents.
ITEMS_TOGETHER = 5_000
# Vectors in a bucket.
BUCKET = 4_096
# This share of the vectors, the longest, is searched first; their scores are what others must reach.
FIRST_SEARCHED = 0.05
# Terms of an item, the weightiest first, whose coordinates bound the scores.
BOUNDING_TERMS = 12
# Bounds are computed in floating point and may be too low by this share.
_SLACK = 1 + 1e-9

# Everything but digits, ASCII letters and other scripts separates terms.
_FOLDED = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order and with repeats; only ASCII letters change case."""
    return (text or b"").translate(_FOLDED).split()


@dataclass
class Items:
    """Search items with their terms by number, and the weight of each term."""

    ids: list
    terms: list[np.ndarray]
    weights: np.ndarray


# -- documents as vectors ------------------------------------------------------------------


def _occurrences(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(`id`, `n`, `terms`, `times`): a document's number of terms, and how often it has those of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in small_batches(batches):
            sizes, terms, times = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                found = terms_of(text)
                own = Counter(filter(known.__contains__, found))
                sizes.append(len(found))
                terms.append([known[t] for t in own])
                times.append(list(own.values()))
            columns = [pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n", "terms", "times"])

    return docs.mapInArrow(run, "id long, n long, terms array<int>, times array<long>")


def _impacts(counted: DataFrame, weights: np.ndarray, documents: int, words: int) -> DataFrame:
    """(`id`, `terms`, `impacts`, `length`) of documents with a term of the vocabulary, the longest vectors first.

    A coordinate is the term's part of a score over the square root of its weight; an item has that root.
    """
    shared = counted.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, times = batch.column("terms"), batch.column("times")
            sizes = np.diff(terms.offsets.to_numpy())
            flat, tf = terms.flatten().to_numpy(), times.flatten().to_numpy()
            m = 100 - 90 + 90 * batch.column("n").to_numpy() * documents // words
            impacts = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(m, sizes))
            squares = shared.value[flat] * impacts.astype(np.float64) ** 2
            length = np.sqrt(np.add.reduceat(squares, np.cumsum(sizes) - sizes))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(impacts))
            columns = [batch.column("id"), terms, lists, pa.array(length)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "terms", "impacts", "length"])

    vectors = counted.filter(F.size("terms") > 0).mapInArrow(run, "id long, terms array<int>, impacts array<long>, length double")
    return vectors.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"))


# -- search --------------------------------------------------------------------------------


class Bucket:
    """Vectors of about one length, by term."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int):
        self.ids = batch.column("id").to_pylist()
        self.length = batch.column("length").to_numpy()
        terms, sizes = batch.column("terms").flatten().to_numpy(), np.diff(batch.column("terms").offsets.to_numpy())
        order = np.argsort(terms, kind="stable")
        self.rows = np.repeat(np.arange(len(self.ids)), sizes)[order]
        self.impacts = batch.column("impacts").flatten().to_numpy()[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.highest = np.zeros(n_terms, np.int64)
        held = np.flatnonzero(np.diff(self.starts))
        self.highest[held] = np.maximum.reduceat(self.impacts, self.starts[held])

    def column(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows with a term, and their impacts."""
        part = slice(self.starts[term], self.starts[term + 1])
        return self.rows[part], self.impacts[part]

    def best(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows that score `least` or more, and their scores; `terms` are an item's, the weightiest first."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        own = weights[terms]
        if self.length.max() * math.sqrt(own.sum()) * _SLACK < least:
            return nothing
        scores, squares = np.zeros(len(self.ids), np.int64), np.zeros(len(self.ids))
        for term, weight in zip(terms[:BOUNDING_TERMS].tolist(), own.tolist(), strict=False):
            rows, impacts = self.column(term)
            scores[rows] += weight * impacts
            squares[rows] += weight * impacts.astype(np.float64) ** 2
        # What the other terms can add, by their highest impacts and by the length that is left.
        others, weight_left = terms[BOUNDING_TERMS:], own[BOUNDING_TERMS:]
        highest = (weight_left * self.highest[others]).sum()
        length_left = np.sqrt(np.maximum(self.length**2 * _SLACK - squares, 0)) * math.sqrt(weight_left.sum())
        able = scores + np.minimum(highest, length_left * _SLACK + 1) >= least
        if not able.any():
            return nothing
        for term, weight in zip(others.tolist(), weight_left.tolist(), strict=True):
            rows, impacts = self.column(term)
            scores[rows] += weight * impacts
        able &= scores >= least
        if able.sum() > BEST:
            able &= scores >= np.partition(scores[able], -BEST)[-BEST]
        found = np.flatnonzero(able)
        return found, scores[found]


def _search(vectors: DataFrame, items: Items, least: list[int]) -> DataFrame:
    """(`item`, `id`, `score`): each task's best documents for each item, those that reach `least`."""
    shared = vectors.sparkSession.sparkContext.broadcast((items.terms, items.weights, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, least = shared.value
        least, best = list(least), [[] for _ in terms]
        for batch in small_batches(batches, BUCKET):
            bucket = Bucket(batch, len(weights))
            for item, own in enumerate(terms):
                rows, scores = bucket.best(own, weights, least[item])
                if not len(rows):
                    continue
                # Smaller ids win; documents without one come last.
                ranked = [(-s, bucket.ids[r] is None, bucket.ids[r]) for r, s in zip(rows.tolist(), scores.tolist(), strict=True)]
                best[item] = heapq.nsmallest(BEST, best[item] + ranked)
                if len(best[item]) == BEST:
                    least[item] = -best[item][-1][0]
        rows = [(item, doc, -score) for item, found in enumerate(best) for score, _, doc in found]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()), strict=True)],
            names=["item", "id", "score"],
        )

    return vectors.mapInArrow(run, "item int, id long, score long")


def _best(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= BEST)


def _search_items(docs: DataFrame, ids: list, words: list[list[bytes]]) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted({t for own in words for t in own}))}
    counted = written(_occurrences(docs, vocabulary), "occurrences")
    total = counted.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(vocabulary), np.int64)
    df[holding["term"].to_numpy()] = holding["count"].to_numpy()
    documents = total[0]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    numbers = (np.array([vocabulary[t] for t in own], np.int64) for own in words)
    items = Items(ids, [own[np.argsort(-weights[own], kind="stable")] for own in numbers], weights)

    vectors = written(_impacts(counted, weights, documents, total[1] or 1), "impacts")
    shortest = vectors.select(F.percentile_approx("length", 1 - FIRST_SEARCHED)).first()[0]
    longest = vectors.filter(F.col("length") >= F.lit(shortest))
    least = [1] * len(ids)
    for row in _best(_search(longest, items, least)).filter(F.col("rank") == BEST).collect():
        least[row["item"]] = row["score"]
    return _best(_search(vectors, items, least))


def search(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ten highest-scoring documents for each search item (`item_id`, `text`).

    Terms are runs of ASCII letters, digits and characters beyond ASCII, compared without
    ASCII case. A rare term weighs more; its further occurrences in a document, and those
    in long documents, count for less. Returns (`item_id`, `rank`, `doc_id`, `score`) for
    scores above 0, the highest first, equal ones by ascending id; fewer than ten rows if
    fewer documents score. Rows with one item id are one item with all their terms. Null
    and empty texts have no terms: such items find nothing, such documents aren't found.
    Repeated documents are ranked each; those without an id come last among equals.
    """
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    wanted = items.select("item_id", F.col("text").cast("binary").alias("text"))
    passes = -(-wanted.count() // ITEMS_TOGETHER)
    wanted = wanted.withColumn("pass", F.pmod(F.xxhash64("item_id"), F.lit(max(passes, 1))))
    spark, found = docs.sparkSession, []
    item_type = items.schema["item_id"].dataType.simpleString()
    for number in range(passes):
        terms: dict[object, set[bytes]] = {}
        for row in wanted.filter(F.col("pass") == number).collect():
            terms.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
        ids = list(terms)
        best = _search_items(rows, ids, [sorted(own) for own in terms.values()])
        names = spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {item_type}")
        found.append(best.join(F.broadcast(names), "item").select("item_id", "rank", F.col("id").alias(doc_id), "score"))
    if not found:
        return spark.createDataFrame([], f"item_id {item_type}, rank int, {doc_id} long, score long")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that are most like each benchmark item."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return search(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
