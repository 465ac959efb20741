"""A text quality classifier that learns from heuristics instead of labels.

Several rough heuristics vote on each document, or abstain. Expectation-maximisation
over the counts of their vote patterns in all documents estimates how often each is
right, and with that how likely each pattern is to be good text. These likelihoods
are the labels for a linear scorer over hashed features, which then judges every text.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.llm.batches import add_columns, small_batches

# (name, good up to, bad from): each measure of a text votes good, bad or, in between, abstains.
LABELLERS = [
    ("marks", 0.03, 0.08),  # share of bytes that are marks rare in prose
    ("marked words", 0.08, 0.25),  # share of words that end in such a mark
    ("capitals", 0.15, 0.35),  # share of words written in capitals
    ("repeated words", 0.55, 0.7),  # share of words that stood in the text before
    ("stutter", 0.03, 0.12),  # share of words equal to the one before
    ("wordless", 0.08, 0.25),  # share of words that are only marks
    ("repeated lines", 0.4, 0.6),  # share of lines that stood in the text before
    ("digits", 0.3, 0.6),  # share of bytes that are digits
]
# With fewer words, repetition says nothing and its labellers abstain.
FEWEST_WORDS = 10
# Different texts that train the scorer, about, at most; half of them likely good, half likely bad.
TRAINING_DOCUMENTS = 6_000
FEATURES = 1 << 18
# Weight of a text's character sequences, taken together, against one measure.
SEQUENCES = 4
# Texts scored lower are rejected.
ACCEPTED_FROM = 0.5

_ABSTAIN, _BAD, _GOOD = 0, 1, 2
_RARE_MARKS = b"#$%&*+/<=>@[\\]^_`{|}~!"
_MARK_ENDS = tuple(_RARE_MARKS.decode())
_DIGITS = b"0123456789"


def measures(text: str) -> list[float | None]:
    """The value of each labeller's measure; None where it can't tell."""
    raw, words, lines = text.encode(), text.split(), text.split("\n")
    n = len(words)
    if not n:
        return [None] * len(LABELLERS)
    enough = n >= FEWEST_WORDS
    return [
        1 - len(raw.translate(None, _RARE_MARKS)) / len(raw),
        sum(map(str.endswith, words, repeat(_MARK_ENDS))) / n,
        sum(map(str.isupper, words)) / n,
        1 - len(set(words)) / n if enough else None,
        sum(map(operator.eq, words, words[1:])) / n if enough else None,
        sum(len(w) < 4 and not any(map(str.isalnum, w)) for w in words) / n,
        1 - len(set(lines)) / len(lines) if len(lines) > 2 else None,
        1 - len(raw.translate(None, _DIGITS)) / len(raw),
    ]


def votes(values: list[float | None]) -> int:
    """The labellers' votes as one number with a base-3 digit for each."""
    pattern = 0
    for value, (_, good, bad) in zip(values, LABELLERS, strict=True):
        vote = _ABSTAIN if value is None or good < value < bad else _GOOD if value <= good else _BAD
        pattern = pattern * 3 + vote
    return pattern


def posteriors(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """How likely each vote pattern is a good text, by expectation-maximisation.

    Bad texts come in kinds, one for each labeller that starts out as finding it; good
    texts are one more class. Within a class labellers vote independently. From the
    counts alone the steps estimate how common each class is and how often each
    labeller votes good on it.
    """
    width = len(LABELLERS)
    digits = patterns[:, None] // 3 ** np.arange(width - 1, -1, -1) % 3
    voted_good, voted_bad = (digits == _GOOD).astype(float), (digits == _BAD).astype(float)
    says_good = np.vstack([np.full(width, 0.98), np.where(np.eye(width, dtype=bool), 0.05, 0.7)])
    share = np.array([0.8] + [0.2 / width] * width)
    chance = np.zeros(len(patterns))
    for _ in range(steps):
        before = chance
        log = np.log(share) + voted_good @ np.log(says_good).T + voted_bad @ np.log1p(-says_good).T
        belongs = np.exp(log - log.max(1, keepdims=True))
        belongs /= belongs.sum(1, keepdims=True)
        chance = belongs[:, 0]
        weight = (belongs * counts[:, None]).T
        # A vote more each way keeps every share off 0 and 1.
        says_good = (weight @ voted_good + 1) / (weight @ (voted_good + voted_bad) + 2)
        share = (weight.sum(1) + 1) / (counts.sum() + width + 1)
        if np.abs(chance - before).max() < 1e-6:
            break
    return chance


def features(text: str, values: list[float | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text: its three-byte sequences, and the binned measures."""
    raw = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    grams = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(0x9E3779B1) >> np.uint32(14)
    bins = [i * 32 + int(v * 20) + 1 if v is not None else i * 32 for i, v in enumerate(values)]
    return grams, np.array(bins, np.uint32) * np.uint32(0x85EBCA6B) >> np.uint32(14)


def judge(text: str, weights: np.ndarray) -> float:
    """A text's score: sequences count by their share of the text, measures singly."""
    grams, bins = features(text, measures(text))
    sequences = weights[grams].mean() if len(grams) else 0.0
    return _logistic(SEQUENCES * sequences + weights[bins].sum() + weights[-1])


def fit_scorer(texts: list[str], chances: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Weights of a logistic scorer for the given likelihoods; the last weight is the intercept."""
    weights, squares = np.zeros(FEATURES + 1, np.float32), np.full(FEATURES + 1, 1e-2, np.float32)
    rows = []
    for text in texts:
        grams, bins = features(text, measures(text))
        keys, counts = np.unique(grams, return_counts=True)
        values = np.concatenate((SEQUENCES * counts / max(len(grams), 1), np.ones(len(bins) + 1)))
        rows.append((np.concatenate((keys, bins, [FEATURES])).astype(np.int32), values.astype(np.float32)))
    draws = np.random.default_rng(0)
    for _ in range(rounds):
        for i in draws.permutation(len(rows)):
            keys, values = rows[i]
            slope = (_logistic((weights[keys] * values).sum()) - chances[i]) * values
            squares[keys] += slope * slope
            weights[keys] -= 0.3 * slope / np.sqrt(squares[keys])
    return weights


def _logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -50, 50))))


def training_texts(docs: DataFrame, text: str = "text", documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """About `documents` whole texts and their chance (`text`, `chance`) to be good, from all documents' votes.

    Copies count as votes, but of the texts returned each is another one: a few
    much-copied texts are neither missed nor sent more than once.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = pa.array([votes(measures(t)) for t in batch.column(0).to_pylist()], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(1), found], names=["digest", "votes"])

    texts = docs.select(F.col(f"`{text}`").alias("text")).filter(F.length("text") > 0)
    hashed = texts.withColumn("digest", F.xxhash64("text"))
    different = hashed.mapInArrow(vote, "digest long, votes int").groupBy("digest", "votes").count()
    counted = different.groupBy("votes").agg(F.sum("count").alias("rows"), F.count("*").alias("texts")).toArrow()
    patterns, counts = counted["votes"].to_numpy(), counted["rows"].to_numpy()
    if not len(patterns):
        return docs.sparkSession.createDataFrame([], "text string, chance double")
    chance = posteriors(patterns, counts)
    good = chance >= 0.5
    known = dict(zip(patterns.tolist(), chance.tolist(), strict=True))
    shares = [min(1.0, documents / 2 / max(counted["texts"].to_numpy()[side].sum(), 1)) for side in (~good, good)]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, draws = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            found = [(t, known.get(votes(measures(t)), 0.5), d) for t, d in zip(texts, draws, strict=True)]
            kept = [(t, c) for t, c, d in found if d < shares[c >= 0.5]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([t for t, _ in kept], pa.string()), pa.array([c for _, c in kept], pa.float64())],
                names=["text", "chance"],
            )

    draw = F.pmod("digest", F.lit(1 << 20)) / (1 << 20)
    drawn = hashed.select("text", draw.alias("draw")).filter(F.col("draw") < max(shares))
    return drawn.mapInArrow(sample, "text string, chance double").distinct()


def train(docs: DataFrame, text: str = "text", documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """A scorer's weights, learned from the training texts."""

    def fit(rows: pa.Table) -> pa.Table:
        # In a fixed order, as the scorer depends on it.
        pairs = sorted(zip(rows["text"].to_pylist(), rows["chance"].to_pylist(), strict=True))
        weights = fit_scorer([t for t, _ in pairs], np.array([c for _, c in pairs]))
        return pa.table({"weights": pa.array([weights.tobytes()], pa.binary())})

    # One task fits the scorer: the sample is bounded, and its texts never reach the driver.
    chosen = training_texts(docs, text, documents)
    fitted = chosen.groupBy(F.lit(True)).applyInArrow(fit, "weights binary").first()
    return np.frombuffer(fitted["weights"], np.float32) if fitted else fit_scorer([], np.zeros(0))


def score(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """`docs` with `quality`, from 0 to 1, of each whole text, and `accepted`.

    Null texts and texts without a word score 0. Repeated rows score alike; columns
    of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        weights = shared.value

        def run(texts: pa.Array) -> list[pa.Array]:
            found = np.array([judge(t, weights) if t and t.strip() else 0.0 for t in texts.to_pylist()], np.float64)
            return [pa.array(found), pa.array(found >= ACCEPTED_FROM)]

        return run

    fields = [T.StructField("quality", T.DoubleType()), T.StructField("accepted", T.BooleanType())]
    return add_columns(docs, [text], fields, start)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, and whether it is good enough to train on."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score(docs, train(docs)).select("doc_id", "quality", "accepted")
