"""Approximate nearest neighbours by cosine, from a small-world graph for each shard.

Vectors are dealt out to shards. Each shard gets a hierarchy of graphs, stored as flat
arrays of neighbours: the upper ones hold ever fewer vectors and lead near the target,
the lowest holds all. Queries descend in every shard, many at once, and the best
answers of all shards are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.batches import written

# Vectors in a shard, about.
SHARD_VECTORS = 8_000
# Queries that a task searches a shard for, about.
BLOCK_QUERIES = 20_000
# Neighbours of a vector in the upper graphs; twice as many in the lowest.
NEIGHBOURS = 16
# Candidates kept while a graph is built, and while it is searched.
BUILD_BREADTH = 64
SEARCH_BREADTH = 96
# Vectors inserted or searched for at once.
TOGETHER = 256


class Graph:
    """A hierarchy of neighbour graphs over unit vectors."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray] | None = None, entry: int = 0):
        self.vectors = vectors
        self.levels = levels if levels is not None else []
        self.entry = entry

    @staticmethod
    def build(vectors: np.ndarray) -> Graph:
        n = len(vectors)
        draws = np.random.default_rng(n).random(n)
        height = np.floor(-np.log(np.maximum(draws, 1e-12)) / math.log(NEIGHBOURS)).astype(int)
        # The tallest come first, so that each insertion finds the upper graphs in place.
        order = np.argsort(-height, kind="stable")
        widths = [2 * NEIGHBOURS, *[NEIGHBOURS] * int(height.max())]
        graph = Graph(vectors, [np.full((n, width), -1, np.int32) for width in widths], int(order[0]))
        for begin in range(0, n, TOGETHER):
            graph._insert(order[begin : begin + TOGETHER], height)
        return graph

    def _insert(self, new: np.ndarray, height: np.ndarray) -> None:
        wanted = self.vectors[new]
        nearest = np.full(len(new), self.entry)
        for level in range(len(self.levels) - 1, -1, -1):
            member = height[new] >= level
            found, close = self._search(wanted, nearest, level, BUILD_BREADTH if member.any() else 1)
            nearest = np.where(found[:, 0] >= 0, found[:, 0], nearest)
            if not member.any():
                continue
            # Vectors that are inserted together are each other's candidates too.
            own = new[member]
            among = self.vectors[own] @ self.vectors[own].T
            np.fill_diagonal(among, -np.inf)
            found = np.hstack([found[member], np.broadcast_to(own, (len(own), len(own)))])
            close = np.hstack([close[member], among])
            # The entry itself starts out inserted, and may be among the new.
            close[found == own[:, None]] = -np.inf
            self._connect(own, found, close, level)

    def _connect(self, own: np.ndarray, found: np.ndarray, close: np.ndarray, level: int) -> None:
        links = self.levels[level]
        links[own] = self._spread(found, close, links.shape[1])
        # Link back; a vector with too many neighbours chooses anew.
        source, at = np.nonzero(links[own] >= 0)
        target, source = links[own][source, at], own[source]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        nodes, starts, counts = np.unique(target, return_index=True, return_counts=True)
        more = np.full((len(nodes), counts.max() if len(nodes) else 0), -1, np.int32)
        more[np.repeat(np.arange(len(nodes)), counts), np.arange(len(target)) - np.repeat(starts, counts)] = source
        for begin in range(0, len(nodes), TOGETHER):
            part = nodes[begin : begin + TOGETHER]
            old = links[part]
            extra = more[begin : begin + TOGETHER]
            extra = np.where((extra[:, :, None] == old[:, None, :]).any(2), -1, extra)
            both = np.hstack([old, extra])
            close = np.einsum("nkd,nd->nk", self.vectors[both], self.vectors[part])
            links[part] = self._spread(both, np.where(both >= 0, close, -np.inf), links.shape[1])

    def _spread(self, found: np.ndarray, close: np.ndarray, width: int) -> np.ndarray:
        """Choose up to `width` neighbours, near ones that lie in different directions first."""
        keep = min(found.shape[1], 2 * width)
        order = np.argsort(-close, axis=1, kind="stable")[:, :keep]
        found, close = np.take_along_axis(found, order, 1), np.take_along_axis(close, order, 1)
        vectors = self.vectors[found]
        nearest_chosen = np.full(close.shape, -np.inf, np.float32)
        chosen = np.zeros(close.shape, bool)
        for at in range(keep):
            chosen[:, at] = np.isfinite(close[:, at]) & (nearest_chosen[:, at] < close[:, at])
            chosen[chosen.sum(1) > width, at] = False
            if at + 1 < keep:
                to_this = np.einsum("nkd,nd->nk", vectors[:, at + 1 :], vectors[:, at])
                later = nearest_chosen[:, at + 1 :]
                np.maximum(later, np.where(chosen[:, at, None], to_this, -np.inf), out=later)
        # Free places go to the nearest of the rest.
        rank = np.where(chosen, 0, np.where(np.isfinite(close), 1, 2)) * keep + np.arange(keep)
        order = np.argsort(rank, axis=1)[:, :width]
        out = np.where(np.isfinite(np.take_along_axis(close, order, 1)), np.take_along_axis(found, order, 1), -1)
        return np.pad(out, ((0, 0), (0, width - out.shape[1])), constant_values=-1)

    def _search(self, wanted: np.ndarray, entries: np.ndarray, level: int, breadth: int) -> tuple[np.ndarray, np.ndarray]:
        """The `breadth` nearest vectors found from each entry in one graph, and their cosines."""
        links, rows = self.levels[level], np.arange(len(wanted))
        seen = np.zeros((len(wanted), len(self.vectors)), bool)
        seen[rows, entries] = True
        found = np.full((len(wanted), breadth), -1, np.int64)
        close = np.full((len(wanted), breadth), -np.inf, np.float32)
        done = np.ones((len(wanted), breadth), bool)
        found[:, 0], close[:, 0], done[:, 0] = entries, np.einsum("nd,nd->n", self.vectors[entries], wanted), False
        live = rows
        while len(live):
            best = np.where(done[live], -np.inf, close[live]).argmax(1)
            open_ = ~done[live, best]
            live, best = live[open_], best[open_]
            if not len(live):
                break
            done[live, best] = True
            near = links[found[live, best]]
            fresh = (near >= 0) & ~seen[live[:, None], near]
            at, column = np.nonzero(fresh)
            seen[live[at], near[at, column]] = True
            cosines = np.where(fresh, np.einsum("nkd,nd->nk", self.vectors[near], wanted[live]), -np.inf)
            all_close = np.hstack([close[live], cosines])
            order = np.argsort(-all_close, axis=1, kind="stable")[:, :breadth]
            close[live] = np.take_along_axis(all_close, order, 1)
            found[live] = np.take_along_axis(np.hstack([found[live], np.where(fresh, near, -1)]), order, 1)
            done[live] = np.take_along_axis(np.hstack([done[live], ~fresh]), order, 1)
        return found, close

    def nearest(self, wanted: np.ndarray, k: int) -> np.ndarray:
        """The numbers of the `k` nearest vectors found for each query, -1 where there are fewer."""
        out = []
        for begin in range(0, len(wanted), TOGETHER):
            part = wanted[begin : begin + TOGETHER]
            entries = np.full(len(part), self.entry)
            for level in range(len(self.levels) - 1, 0, -1):
                entries = self._search(part, entries, level, 1)[0][:, 0]
            out.append(self._search(part, entries, 0, max(SEARCH_BREADTH, k))[0][:, :k])
        return np.concatenate(out)


def usable_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """(`id`, `v`) of the rows with an id and a finite vector other than zero; repeated rows once."""
    value = F.transform(F.col(f"`{embedding}`"), lambda x: x.cast("double"))
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), value.alias("v")).dropna()
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.filter(~F.coalesce(bad, F.lit(True)) & F.exists("v", lambda x: x != 0)).distinct()


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


_INDEX = "dim int, shard long, ids array<long>, vectors binary, levels array<binary>, entry int"


def build_index(points: DataFrame, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """A row for each shard of the rows (`id`, `v`): its vectors and its graphs as flat arrays.

    Vectors of different lengths lie in different shards.
    """
    shards = max(1, round(points.count() / shard_vectors))

    def build(group: pa.Table) -> pa.Table:
        vectors = _matrix(group["v"])
        graph = Graph.build(_unit(vectors))
        row = {
            "dim": vectors.shape[1],
            "shard": group["shard"][0].as_py(),
            "ids": group["id"].to_pylist(),
            "vectors": vectors.astype("<f8").tobytes(),
            "levels": [level.astype("<i4").tobytes() for level in graph.levels],
            "entry": graph.entry,
        }
        return pa.Table.from_pylist([row], schema=_ARROW_INDEX)

    dealt = points.select("id", "v", F.size("v").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"))
    return written(dealt.groupBy("dim", "shard").applyInArrow(build, _INDEX), "neighbour-graphs")


_ARROW_INDEX = pa.schema(
    [
        ("dim", pa.int32()),
        ("shard", pa.int64()),
        ("ids", pa.list_(pa.int64())),
        ("vectors", pa.binary()),
        ("levels", pa.list_(pa.binary())),
        ("entry", pa.int32()),
    ]
)


def in_blocks(queries: DataFrame, block_queries: int) -> tuple[DataFrame, int]:
    """`queries` with the number of their `block` of about `block_queries` rows, and how many blocks there are."""
    blocks = max(1, math.ceil(queries.count() / block_queries))
    return queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), blocks


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(`query_id`, `id`, `score`): the `k` nearest found for each query (`id`, `v`) in each shard.

    Scores are cosines of the original vectors in double precision. A task holds one
    shard and one block of queries.
    """

    def search(group: pa.Table, shard: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "id": [], "score": []}
        if group.num_rows and shard.num_rows:
            row = shard.slice(0, 1).to_pylist()[0]
            vectors = np.frombuffer(row["vectors"], "<f8").reshape(-1, row["dim"])
            levels = [np.frombuffer(level, "<i4").reshape(len(vectors), -1) for level in row["levels"]]
            wanted, ids = _matrix(group["v"]), np.array(row["ids"])
            at = Graph(_unit(vectors), levels, row["entry"]).nearest(_unit(wanted), k)
            query, column = np.nonzero(at >= 0)
            one, other = wanted[query], vectors[at[query, column]]
            lengths = np.sqrt((one * one).sum(1)) * np.sqrt((other * other).sum(1))
            found = {
                "query_id": group["id"].to_numpy()[query],
                "id": ids[at[query, column]],
                "score": (one * other).sum(1) / lengths,
            }
        return pa.table(found, schema=pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]))

    shards = index.select(F.col("dim").alias("dim"), F.col("shard").alias("shard"))
    dealt, blocks = in_blocks(queries, BLOCK_QUERIES)
    sent = dealt.withColumn("dim", F.size("v")).join(shards, "dim")
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    key = ["dim", "shard", "block"]
    return sent.groupBy(*key).cogroup(graphs.groupBy(*key)).applyInArrow(
        search, "query_id long, id long, score double"
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """The `k` nearest found vectors of each query, as (`query_id`, `rank`, `vec_id`, `score`).

    A query's own id is no answer. Null and zero vectors and those with null or
    non-finite components take no part, as queries or as answers; vectors only compare
    with others of their length. Ties go to the smaller id. Equal vectors are indexed
    once, so that a large group of them neither hides others nor gathers in a shard.
    """
    rows = usable_vectors(vectors, vec_id, embedding)
    # No answer needs more than k of equal vectors besides the query's own.
    first = Window.partitionBy("v").orderBy("id")
    members = written(rows.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k + 1), "vectors")
    points = members.filter("place = 1").select("id", "v")
    alike = members.join(points.withColumnRenamed("id", "point"), "v").select("point", "id")

    wanted = usable_vectors(queries, vec_id, embedding)
    found = search_index(build_index(points), wanted, k + 1).withColumnRenamed("id", "point")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    answers = found.join(alike, "point").filter("id != query_id").withColumn("rank", F.row_number().over(best))
    return answers.filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))
