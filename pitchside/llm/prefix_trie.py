"""The trie of conversation prefixes: what conversations share from their first turn on.

A node is a distinct sequence of first turns. Each conversation becomes a path of
prefix digests. Nodes with very many conversations are few; the trie below them falls
into small subtrees, which are gathered in shards. A shard gives every digest its slot
through a minimal perfect hash, scatters the counts into flat arrays, and adds each
node's sums to its parent's slot, the deepest nodes first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.batches import small_batches, written

# A node with more conversations is large: its subtree is spread over shards.
LARGE_NODE = 1_000
# There are at most so many large nodes on average depth: with more prefixes, nodes must be larger.
LARGE_NODES = 100_000
# Prefixes of all conversations that one shard holds, about.
SHARD_PREFIXES = 50_000
# Conversations whose ids travel together to the digest of a large node's ends.
ENDS_TOGETHER = 50_000

_NODES = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_EMPTY = hashlib.sha256().hexdigest()


class PerfectHash:
    """Gives each of n distinct keys, rows of two 64-bit numbers, its own slot from 0 to n-1.

    At every level keys that fall on a place alone take it; the others go on to the
    next. A slot is a place's rank among those taken, and holds its key, so that
    foreign keys are told apart.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.zeros((len(keys), 2), np.uint64)
        taken, left = 0, keys
        while len(left):
            at = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            slots = np.where(alone, np.cumsum(alone) - 1 + taken, -1)
            self.levels.append(slots)
            placed = slots[at] >= 0
            self.keys[slots[at[placed]]] = left[placed]
            taken, left = taken + int(placed.sum()), left[~placed]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] + keys[:, 1] * np.uint64(2 * level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot, -1 for keys that it doesn't hold."""
        found = np.full(len(keys), -1)
        open_ = np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            own = slots[self._places(keys[open_], level, len(slots))]
            found[open_] = own
            open_ = open_[own < 0]
        held = found >= 0
        held[held] = (self.keys[found[held]] == keys[held]).all(axis=1)
        return np.where(held, found, -1)


def distinct_keys(keys: np.ndarray) -> np.ndarray:
    keys = keys[np.lexsort((keys[:, 1], keys[:, 0]))]
    return keys[np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1)))] if len(keys) else keys


def accumulate(parent: np.ndarray, depth: np.ndarray, sums: list[np.ndarray]) -> None:
    """Add every node's sums to its parent's, from the deepest nodes up; tops have parent -1."""
    order = np.argsort(-depth, kind="stable")
    for nodes in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        nodes = nodes[parent[nodes] >= 0]
        for values in sums:
            np.add.at(values, parent[nodes], values[nodes])


def _keys(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


# -- paths ---------------------------------------------------------------------------------


def _paths(conversations: DataFrame) -> DataFrame:
    """Each conversation's prefix digests, from the root's on, and the code points of each last text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            digests, letters = [], []
            for turns in batch.column("turns").to_pylist():
                own, sizes = [hashlib.blake2b(digest_size=16).digest()], [0]
                for turn in turns or []:
                    role, text = ((turn or {}).get(name) or "" for name in ("role", "text"))
                    raw = role.encode()
                    own.append(hashlib.blake2b(b"%s%d %s%s" % (own[-1], len(raw), raw, text.encode()), digest_size=16).digest())
                    sizes.append(len(text))
                digests.append(b"".join(own))
                letters.append(np.array(sizes, np.int32).tobytes())
            columns = [batch.column("conv_id"), pa.array(digests, pa.binary()), pa.array(letters, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "digests", "letters"])

    return conversations.mapInArrow(run, "conv_id long, digests binary, letters binary")


def _large_nodes(paths: DataFrame, larger_than: int) -> DataFrame:
    """The nodes with more conversations than that; every such node's parent is one too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests, letters = (c.to_pylist() for c in batch.columns)
            sizes = np.array([len(own) // 4 for own in letters])
            depth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            flat = [own[i : i + 16] for own in digests for i in range(0, len(own), 16)]
            before = [flat[i - 1] if d else None for i, d in enumerate(depth.tolist())]
            columns = [
                pa.array(flat, pa.binary()),
                pa.array(before, pa.binary()),
                pa.array(depth.astype(np.int32)),
                pa.array(np.frombuffer(b"".join(letters), np.int32)),
                pa.array(np.repeat(np.array(ids, np.int64), sizes)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["digest", "parent", "depth", "letters", "conv_id"])

    rows = paths.mapInArrow(run, "digest binary, parent binary, depth int, letters int, conv_id long")
    shared = [F.any_value(name).alias(name) for name in ("parent", "depth", "letters")]
    counted = rows.groupBy("digest").agg(*shared, F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    return counted.filter(F.col("n_convs") > larger_than)


# -- shards --------------------------------------------------------------------------------


def _below_large(paths: DataFrame, large: PerfectHash) -> DataFrame:
    """Each conversation's path after its large nodes, with the digest of the last one, and where it leaves them.

    `top` is the first node on the rest of the path, null if nothing is left.
    """
    shared = paths.sparkSession.sparkContext.broadcast(large)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, letters = batch.column("digests").to_pylist(), batch.column("letters").to_pylist()
            sizes = np.array([len(own) // 16 for own in digests])
            held = shared.value.slots(_keys(digests)) >= 0
            # Large nodes lead every path.
            depth = np.add.reduceat(held, np.cumsum(sizes) - sizes, dtype=np.int64) if len(sizes) else sizes
            tops = [own[16 * d : 16 * d + 16] or None for own, d in zip(digests, depth.tolist(), strict=True)]
            above = [own[16 * d - 16 : 16 * d] or None for own, d in zip(digests, depth.tolist(), strict=True)]
            columns = [
                batch.column("conv_id"),
                pa.array(depth.astype(np.int32)),
                pa.array(tops, pa.binary()),
                pa.array(above, pa.binary()),
                pa.array([own[16 * d :] for own, d in zip(digests, depth.tolist(), strict=True)], pa.binary()),
                pa.array([own[4 * d :] for own, d in zip(letters, depth.tolist(), strict=True)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "depth", "top", "above", "digests", "letters"])

    return paths.mapInArrow(
        run, "conv_id long, depth int, top binary, above binary, digests binary, letters binary"
    )


def _ends(slots: np.ndarray, ids: np.ndarray, n: int) -> list[str]:
    """For each slot, the digest of the ascending ids that end there."""
    order = np.lexsort((ids, slots))
    begins = np.searchsorted(slots[order], np.arange(n + 1))
    texts = list(map(str, ids[order].tolist()))
    return [
        hashlib.sha256(",".join(texts[a:b]).encode()).hexdigest() if b > a else _EMPTY
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)
    ]


def _shard(group: pa.Table) -> pa.Table:
    """All nodes of a shard's subtrees; tops carry the large node `above` them."""
    ids, starts = group["conv_id"].to_numpy(), group["depth"].to_numpy()
    digests, letters = group["digests"].to_pylist(), group["letters"].to_pylist()
    keys = _keys(digests)
    slots_of = PerfectHash(distinct_keys(keys))
    slot, n = slots_of.slots(keys), len(slots_of.keys)

    sizes = np.array([len(own) // 16 for own in digests])
    first = np.cumsum(sizes) - sizes
    inner = np.ones(len(slot), bool)
    inner[first] = False
    depth, text, parent = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, -1)
    depth[slot] = np.arange(len(slot)) + np.repeat(starts - first, sizes)
    text[slot] = np.frombuffer(b"".join(letters), np.int32)
    parent[slot[inner]] = slot[np.flatnonzero(inner) - 1]
    smallest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(smallest, slot, np.repeat(ids, sizes))

    convs = np.bincount(slot, minlength=n)
    children = np.bincount(parent[parent >= 0], minlength=n)
    leaves, saved = (children == 0).astype(np.int64), (convs - 1) * text
    accumulate(parent, depth, [leaves, saved])

    above: list[bytes | None] = [None] * n
    for i, own in zip(slot[first].tolist(), group["above"].to_pylist(), strict=True):
        above[i] = own
    columns = {
        "conv_id": smallest,
        "depth": depth.astype(np.int32),
        "parent_conv_id": pa.array(smallest[parent], mask=parent < 0),
        "n_convs": convs,
        "n_children": children,
        "n_leaves": leaves,
        "saved_tokens": saved,
        "ends_sha256": _ends(slot[first + sizes - 1], ids, n),
        "above": pa.array(above, pa.binary()),
    }
    return pa.table(columns)


def _join_large(table: pa.Table) -> pa.Table:
    """The large nodes with their subtrees' sums, from their own counts and what lies below them."""
    digests = table["digest"].to_pylist()
    slots_of = PerfectHash(_keys(digests))
    order = np.argsort(slots_of.slots(_keys(digests)))
    table = table.take(pa.array(order))
    parent, parents = np.full(len(order), -1), table["parent"].to_pylist()
    inner = np.array([p is not None for p in parents])
    parent[inner] = slots_of.slots(_keys([p for p in parents if p is not None]))
    ids, convs, depth = (table[name].to_numpy() for name in ("conv_id", "n_convs", "depth"))
    children = table["tops"].to_numpy() + np.bincount(parent[inner], minlength=len(order))
    leaves = table["leaves"].to_numpy() + (children == 0)
    saved = table["saved"].to_numpy() + (convs - 1) * table["letters"].to_numpy()
    accumulate(parent, depth, [leaves, saved])
    columns = [ids, depth, pa.array(ids[parent], mask=parent < 0), convs, children, leaves, saved, table["digest"]]
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "digest"]
    return pa.table(columns, names=names)


def _large_ends(ending: DataFrame) -> DataFrame:
    """(`digest`, `ends_sha256`) of large nodes, from the (`digest`, `conv_id`) of conversations that end there.

    Ids are sorted over many tasks and joined to texts there; the digest streams those.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, ENDS_TOGETHER):
            digests, ids = batch.column("digest").to_pylist(), batch.column("conv_id").to_pylist()
            begins = [i for i, own in enumerate(digests) if not i or own != digests[i - 1]]
            rows = [(digests[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in zip(begins, [*begins[1:], len(ids)], strict=True)]
            yield pa.RecordBatch.from_pylist([dict(zip(("digest", "least", "ids"), row, strict=True)) for row in rows], schema=joined)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, hashlib.sha256()
        for batch in batches:
            for own, text in zip(batch.column("digest").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if own == current:
                    running.update(b"," + text.encode())
                    continue
                if current is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([running.hexdigest()])], names=["digest", "ends_sha256"])
                current, running = own, hashlib.sha256(text.encode())
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([running.hexdigest()])], names=["digest", "ends_sha256"])

    joined = pa.schema([("digest", pa.binary()), ("least", pa.int64()), ("ids", pa.string())])
    ranged = ending.repartitionByRange("digest", "conv_id").sortWithinPartitions("digest", "conv_id")
    texts = ranged.mapInArrow(join, "digest binary, least long, ids string")
    together = texts.repartition("digest").sortWithinPartitions("digest", "least")
    return together.mapInArrow(digest, "digest binary, ends_sha256 string")


# -- the trie ------------------------------------------------------------------------------


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """Every node of the prefix trie of conversations (`conv_id`, `turns`: a list of `role` and `text`).

    A node is a distinct sequence of first turns, the root the empty one; its members
    are the conversations that start with it. Returns for each node its smallest
    member's `conv_id`, its `depth` in turns, `parent_conv_id` (the parent's smallest
    member, null for the root), `n_convs`, `n_children`, `n_leaves` (nodes without
    children in its subtree, itself included), `saved_tokens` (for its subtree, the code
    points of each node's last text times its members but one: what sharing prefixes
    saves) and `ends_sha256` (the digest of the comma-joined ids of conversations that
    end there).

    A null list counts as one without turns; null roles and texts count as empty.
    Repeated rows are members of their own. Rows without an id are left out. An empty
    table has no nodes.
    """
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turns").filter("conv_id is not null")
    paths = written(_paths(rows), "prefix-paths")
    prefixes = paths.select(F.coalesce(F.sum(F.octet_length("letters")), F.lit(0)) / 4).first()[0]
    large = written(_large_nodes(paths, max(LARGE_NODE, int(prefixes) // LARGE_NODES)), "large-nodes")
    held = PerfectHash(_keys(large.select("digest").toArrow()["digest"].to_pylist()))

    below = _below_large(paths, held)
    shards = 1 + int(prefixes) // SHARD_PREFIXES
    shard = F.pmod(F.xxhash64("top"), F.lit(shards)).alias("shard")
    small = below.filter("top is not null").groupBy(shard).applyInArrow(
        _shard, _NODES + ", ends_sha256 string, above binary"
    )
    small = written(small, "small-nodes")

    sums = [F.count("*").alias("tops"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")]
    tops = small.filter("above is not null").groupBy(F.col("above").alias("digest")).agg(*sums)
    # One task for all large nodes: their number is bounded.
    counted = large.join(tops, "digest", "left").fillna(0, ["tops", "leaves", "saved"])
    upper = counted.groupBy(F.lit(True)).applyInArrow(_join_large, _NODES + ", digest binary")
    ends = _large_ends(below.filter("top is null").select(F.col("above").alias("digest"), "conv_id"))
    upper = upper.join(ends, "digest", "left").fillna(_EMPTY, ["ends_sha256"]).drop("digest")

    parents = large.select(F.col("digest").alias("above"), F.col("conv_id").alias("above_id"))
    lower = small.join(F.broadcast(parents), "above", "left")
    lower = lower.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_id")).select(upper.columns)
    return upper.unionByName(lower)
