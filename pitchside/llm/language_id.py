"""Language identification with interpolated Kneser-Ney character models.

Each language gets a model of its letter sequences. All models share sorted arrays of
hashed n-grams, each with the counts of the languages that have it. A text goes to the language
under which its letters have the lowest mean cross-entropy. A text that even this
language explains much worse than the texts it was calibrated on is rejected.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.llm.batches import add_columns, small_batches, written

# Characters in the longest n-grams; four 16-bit codes fill a 64-bit hash without collisions.
ORDER = 4
# Different labelled texts that each language learns from, about, at most.
TRAINING_DOCUMENTS = 3_000
# A language with fewer learns from all its texts and keeps none back to calibrate on.
CALIBRATED_FROM = 30
# A text is rejected at this many times the farthest distance of the calibration texts.
REJECTION_MARGIN = 4.0
# Letters beyond these make neither the score nor the rejection stricter.
SCORED_LETTERS = 100
# Different n-grams whose chances in all languages are computed at once.
TOGETHER = 1 << 16
UNKNOWN = "und"

_BITS = np.uint64(16)
_NO_LETTER = np.uint16(1)
# Unassigned characters may be letters in a later version of Unicode.
_ANY_LETTER = r"[\p{L}\p{Cn}]"


@functools.lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    """For each code point: a 16-bit code of the letter, 1 for anything else; 0 is never used."""
    codes = np.arange(0x110000, dtype=np.uint32)
    letters = np.fromiter((chr(c).isalpha() for c in codes.tolist()), bool, len(codes))
    # Letters beyond the basic plane share codes; their scripts still differ.
    return np.where(letters, np.maximum(codes % 65521, 2), _NO_LETTER).astype(np.uint16)


class Letters:
    """Turns texts into lower-case letter codes, with one break between words."""

    def __init__(self) -> None:
        self.table = _letter_table()

    def codes(self, text: str) -> np.ndarray:
        """The codes of a text's words with one break around each; empty without letters."""
        codes = self.table[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)]
        breaks = codes == _NO_LETTER
        kept = np.ones(len(codes), bool)
        kept[1:] = ~(breaks[1:] & breaks[:-1])
        codes = codes[kept]
        return codes if len(codes) > 1 else codes[:0]

    def ngrams(self, text: str) -> np.ndarray:
        """The hash of the n-gram that ends at each character after the first break."""
        codes = self.codes(text).astype(np.uint64)
        if len(codes) < 2:
            return np.zeros(0, np.uint64)
        padded = np.concatenate((np.full(ORDER - 2, _NO_LETTER, np.uint64), codes))
        grams = np.zeros(len(codes) - 1, np.uint64)
        for i in range(ORDER):
            grams = grams << _BITS | padded[i : i + len(grams)]
        return grams


class Counts:
    """Numbers for pairs of an n-gram and a language; only pairs that occur take space."""

    def __init__(self, table: pa.Table, languages: list[str], names: list[str]):
        grams = table["gram"].to_numpy().view(np.uint64)
        language = pc.index_in(table["lang"], value_set=pa.array(languages, pa.string())).to_numpy()
        order = np.argsort(grams, kind="stable")
        self.grams, starts = np.unique(grams[order], return_index=True)
        self.starts = np.append(starts, len(grams))
        self.language = language[order].astype(np.int32)
        self.numbers = [table[name].to_numpy()[order] for name in names]
        self.width = len(languages)

    def find(self, wanted: np.ndarray) -> list[np.ndarray]:
        """For each number, a row for each wanted n-gram with a column for each language; 0 if unseen."""
        at = np.minimum(np.searchsorted(self.grams, wanted), len(self.grams) - 1)
        row = np.flatnonzero(self.grams[at] == wanted)
        begin, end = self.starts[at[row]], self.starts[at[row] + 1]
        sizes = end - begin
        pairs = np.repeat(end - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        row, out = np.repeat(row, sizes), []
        for numbers in self.numbers:
            out.append(np.zeros((len(wanted), self.width)))
            out[-1][row, self.language[pairs]] = numbers[pairs]
        return out


@dataclass
class Models:
    """The models of all languages. For each order from 1: counts of n-grams and contexts, discounts."""

    languages: list[str]
    letters: int = 1
    grams: list[Counts] = field(default_factory=list)
    contexts: list[Counts] = field(default_factory=list)
    discounts: list[np.ndarray] = field(default_factory=list)
    usual: np.ndarray | None = None
    farthest: float = np.inf

    @staticmethod
    def fit(counted: DataFrame) -> Models:
        """From counts `n` of the longest n-grams `gram` of each `lang`."""
        orders = [counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))]
        for order in range(ORDER - 1, 0, -1):
            # A shorter n-gram counts once for each character seen before it.
            shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * order) - 1)).alias("gram")
            orders.append(orders[-1].groupBy("lang", shorter).agg(F.count("*").alias("n")))
        numbered = [grams.withColumn("order", F.lit(ORDER - i)) for i, grams in enumerate(orders)]
        grams = written(functools.reduce(DataFrame.unionByName, numbered), "ngrams")
        once, twice = (F.count_if(F.col("n") == k).alias(name) for k, name in ((1, "once"), (2, "twice")))
        rare = grams.groupBy("order", "lang").agg(once, twice)
        discount = F.when(F.col("once") > 0, F.col("once") / (F.col("once") + 2 * F.col("twice"))).otherwise(0.5)
        discounts = {(r["order"], r["lang"]): r["discount"] for r in rare.withColumn("discount", discount).collect()}
        models = Models(sorted({lang for _, lang in discounts}))
        if not models.languages:
            return models
        context = F.shiftrightunsigned("gram", 16).alias("gram")
        contexts = grams.groupBy("order", "lang", context).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
        all_grams, all_contexts = grams.toArrow(), contexts.toArrow()
        for order in range(1, ORDER + 1):
            own = pc.field("order") == order
            models.grams.append(Counts(all_grams.filter(own), models.languages, ["n"]))
            models.contexts.append(Counts(all_contexts.filter(own), models.languages, ["total", "kinds"]))
            models.discounts.append(np.array([discounts[order, lang] for lang in models.languages]))
        models.letters = len(models.grams[0].grams) + 1
        return models

    def chance(self, grams: np.ndarray, order: int) -> np.ndarray:
        """The probability, in each language, of each n-gram's last character after the others."""
        if order == 0:
            return np.full((len(grams), len(self.languages)), 1 / self.letters)
        shorter = self.chance(grams & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
        (seen,), (total, kinds) = self.grams[order - 1].find(grams), self.contexts[order - 1].find(grams >> _BITS)
        discount = self.discounts[order - 1]
        both = np.maximum(seen - discount, 0) + discount * kinds * shorter
        return np.where(total > 0, both / np.maximum(total, 1), shorter)

    def cross_entropy(self, texts: list[np.ndarray]) -> np.ndarray:
        """The mean negative logarithm of each text's n-grams in each language; texts aren't empty."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        grams, at = np.unique(np.concatenate(texts), return_inverse=True)
        logs = np.empty((len(grams), len(self.languages)), np.float32)
        for begin in range(0, len(grams), TOGETHER):
            logs[begin : begin + TOGETHER] = np.log(self.chance(grams[begin : begin + TOGETHER], ORDER))
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        return -np.add.reduceat(logs[at], starts, axis=0, dtype=np.float64) / sizes[:, None]

    def calibrate(self, tests: pa.Table) -> None:
        """Set each language's usual cross-entropy and the rejection limit from identified, labelled texts."""
        if not tests.num_rows:
            return
        language = np.searchsorted(np.array(self.languages, object), np.array(tests["lang"].to_pylist(), object))
        entropy, sizes = tests["entropy"].to_numpy(), tests["letters"].to_numpy()
        total = np.bincount(language, sizes, len(self.languages))
        own = np.bincount(language, entropy * sizes, len(self.languages)) / np.maximum(total, 1)
        # Other languages don't tell what is usual in one without such texts; it rejects nothing.
        self.usual = np.where(total > 0, own, np.inf)
        self.farthest = REJECTION_MARGIN * max(1.0, self._distance(language, entropy, sizes).max())

    def _distance(self, language: np.ndarray, entropy: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How much worse than usual a language explains texts; short texts vary more."""
        return (entropy - self.usual[language]) * np.sqrt(np.minimum(sizes, SCORED_LETTERS))

    def accepts(self, language: np.ndarray, entropy: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        if self.usual is None:
            return np.ones(len(language), bool)
        return self._distance(language, entropy, sizes) <= self.farthest


def _chosen(labelled: DataFrame, limit: int) -> DataFrame:
    """About `limit` different texts of each language, or all if it has fewer, chosen by a hash of the text.

    `tests` marks the one in ten that only calibrates, in languages with enough others.
    """
    texts = labelled.filter(F.col("text").rlike(_ANY_LETTER)).withColumn("digest", F.xxhash64("text"))
    counts = texts.groupBy("lang").agg(F.countDistinct("digest").alias("n"))
    draw = F.pmod("digest", F.lit(1 << 20)) / (1 << 20)
    tests = (F.least("n", F.lit(limit)) >= CALIBRATED_FROM) & (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(10)) == 0)
    # A row for each language: sent to all tasks, so that no text is dealt out by its language.
    drawn = texts.join(F.broadcast(counts), "lang").filter(draw < F.lit(float(limit)) / F.col("n"))
    return drawn.select("text", "lang", tests.alias("tests")).distinct()


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", documents: int = TRAINING_DOCUMENTS) -> Models:
    """Models of all languages in `labelled`, from about `documents` whole texts of each.

    Rows without text or language are ignored, and so are texts without a letter.
    Copies of a text count once. One text in ten only calibrates, but a language with
    few texts learns from all of them.
    """
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).dropna()
    chosen = written(_chosen(rows, documents), "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters()
        for batch in small_batches(batches):
            texts: dict[str, list[np.ndarray]] = {}
            for value, language in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                texts.setdefault(language, []).append(letters.ngrams(value))
            for language, found in texts.items():
                grams, counts = np.unique(np.concatenate(found), return_counts=True)
                columns = [pa.array([language] * len(grams), pa.string()), grams.view(np.int64), counts]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lang", "gram", "n"])

    counted = chosen.filter(~F.col("tests")).select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
    models = Models.fit(counted)
    if models.languages:
        known = F.col("lang").isin(models.languages) & (F.col("letters") > 0)
        tests = identify(chosen.filter("tests"), models).filter(known)
        models.calibrate(tests.select("lang", "entropy", "letters").toArrow())
    return models


_FIELDS = [
    T.StructField("lang_pred", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("entropy", T.DoubleType()),
    T.StructField("letters", T.LongType()),
]


def identify(docs: DataFrame, models: Models, text: str = "text") -> DataFrame:
    """`docs` with the language of each whole text, and whether the model accepts it.

    Adds `lang_pred` (`und` for null and for texts without a letter), `score` (the
    share of the best language against the others, 0 for `und`), `accepted`,
    `entropy` (mean for each letter under the best language) and `letters`, and
    replaces columns of these names. Equally likely languages go to the first by name.
    Where no language was learned, every text is `und`, and those with a letter are accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        letters, models = Letters(), shared.value

        def predict(texts: pa.Array) -> list[pa.Array]:
            found = [letters.ngrams(t or "") for t in texts.to_pylist()]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            known = np.flatnonzero(sizes > 0)
            best = np.full(len(found), len(models.languages))
            score, entropy, accepted = np.zeros(len(found)), np.zeros(len(found)), sizes > 0
            if len(known) and models.languages:
                each = models.cross_entropy([found[i] for i in known])
                best[known] = each.argmin(1)
                entropy[known] = each.min(1)
                worse = (each - each.min(1)[:, None]) * np.minimum(sizes[known], SCORED_LETTERS)[:, None]
                score[known] = 1 / np.exp(-worse).sum(1)
                accepted[known] = models.accepts(best[known], entropy[known], sizes[known])
            names = np.array([*models.languages, UNKNOWN], object)[best]
            return [pa.array(c) for c in (pa.array(names, pa.string()), score, accepted, entropy, sizes)]

        return predict

    return add_columns(docs, [text], _FIELDS, start)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    models = train(docs.filter(fold != 2))
    return identify(docs.select("doc_id", "text"), models).select(
        "doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted"
    )
