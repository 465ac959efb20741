"""Pack token ids of documents into training sequences of one length.

Documents longer than a sequence are split without loss. The pieces are packed best
fit, longest first: each goes to the open sequence with the least room that suffices,
which a tree over the amounts of room finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.batches import small_batches
from pitchside.llm.word_lexicon import encode_texts, tokenizer_text

SEQUENCE_TOKENS = 4096
# Tokens that a task packs together; more would fill sequences little better.
PACKED_TOKENS = 4_000_000


class Rooms:
    """Open sequences by the room they have left; finds the least room that suffices."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, room: int, change: int) -> None:
        at = room + self.leaves
        while at:
            self.open[at] += change
            at >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.sequences[room].append(sequence)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The sequence with the least room of at least `need`, and its room."""
        at = need + self.leaves
        if not self.open[at]:
            # Up to the first ancestor with a filled branch to the right, and down that branch.
            while at > 1 and (at & 1 or not self.open[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at *= 2
                at += not self.open[at]
        room = at - self.leaves
        self._add(room, -1)
        return self.sequences[room].pop(), room


def best_fit(lengths: list[int], most: int) -> list[list[int]]:
    """The numbers of the pieces in each sequence; the longest are placed first."""
    rooms, packed = Rooms(most), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = rooms.take(lengths[piece])
        if found is None:
            found = len(packed), most
            packed.append([])
        sequence, room = found
        packed[sequence].append(piece)
        if room > lengths[piece]:
            rooms.put(sequence, room - lengths[piece])
    return packed


def pack(docs: DataFrame, doc_id: str = "doc_id", ids: str = "token_ids", tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of exactly `tokens` ids, made of the documents' little-endian 32-bit `ids`.

    For each sequence: `ids` and `positions` as rows of 32-bit integers, padded with 0,
    where positions begin anew with each piece; `cumulative_lengths`, from 0 to the number
    of used ids; and each piece's `doc_ids` and `offsets` in its document, by which the
    documents can be restored. Documents without ids (null or empty) are in no sequence.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[tuple[int | None, int, np.ndarray]] = []
        held = 0
        for batch in small_batches(batches):
            for doc, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = np.frombuffer(raw or b"", "<u4")
                pieces += [(doc, at, own[at : at + tokens]) for at in range(0, len(own), tokens)]
                held += len(own)
                if held >= PACKED_TOKENS:
                    yield from _sequences(pieces, tokens)
                    pieces, held = [], 0
        yield from _sequences(pieces, tokens)

    schema = "ids binary, positions binary, cumulative_lengths array<int>, doc_ids array<long>, offsets array<long>"
    return docs.select(f"`{doc_id}`", f"`{ids}`").mapInArrow(run, schema)


def _sequences(pieces: list[tuple[int | None, int, np.ndarray]], tokens: int) -> Iterator[pa.RecordBatch]:
    packed = best_fit([len(p[2]) for p in pieces], tokens)
    for begin in range(0, len(packed), 256):
        rows = [[pieces[i] for i in sequence] for sequence in packed[begin : begin + 256]]
        ids, positions = np.zeros((len(rows), tokens), "<u4"), np.zeros((len(rows), tokens), "<u4")
        ends = []
        for row, own in enumerate(rows):
            end = np.cumsum([0, *(len(p[2]) for p in own)])
            ids[row, : end[-1]] = np.concatenate([p[2] for p in own])
            positions[row, : end[-1]] = np.concatenate([np.arange(len(p[2])) for p in own])
            ends.append(end.tolist())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([r.tobytes() for r in ids], pa.binary()),
                pa.array([r.tobytes() for r in positions], pa.binary()),
                pa.array(ends, pa.list_(pa.int32())),
                pa.array([[p[0] for p in own] for own in rows], pa.list_(pa.int64())),
                pa.array([[p[1] for p in own] for own in rows], pa.list_(pa.int64())),
            ],
            names=["ids", "positions", "cumulative_lengths", "doc_ids", "offsets"],
        )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed training sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.col("text").alias("token_ids"))
    return pack(encode_texts(docs, tokenizer_text("word_bpe_49k.json"), text="token_ids"))
