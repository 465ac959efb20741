"""Token counts of every prefix of every text, for a SentencePiece BPE model.

A text's encoding ends in exactly one token, and what stands before that token is
itself the encoding of a shorter prefix. So one pass over the characters finds, for
each prefix, the last token and with it the count: one more than the count of the
prefix before that token. The counts are stored as one byte of change per
character; truncation and budget questions read them without encoding again.
"""

from __future__ import annotations

import functools
import gc
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.llm.batches import add_columns

# Pieces of text whose counts one Python worker remembers.
REMEMBERED = 600_000
# Pairs of tokens that one Python worker remembers.
REMEMBERED_PAIRS = 1_000_000
# Documents with more tokens than this don't fit a training window.
TOKEN_LIMIT = 4096


class PrefixCounter:
    """Counts the tokens of all prefixes of texts, remembering pieces between spaces."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        kinds = (processor.is_byte, processor.is_control, processor.is_unknown, processor.is_unused)
        self.rank = {
            processor.id_to_piece(i).replace("▁", " "): -processor.get_score(i)
            for i in range(processor.get_piece_size())
            if not any(kind(i) for kind in kinds)
        }
        inside = [p for p in self.rank if re.search(r"[^ ] |\n|[^\W_²][\W_²]", p)]
        probe = "ﬁ  Ａ "
        same = processor.decode(processor.encode(probe)) == probe and processor.encode("a", out_type=str) == ["▁a"]
        if inside or not same:
            raise ValueError("the model joins a word with what follows it, or changes characters")
        # Ends of tokens: a search backwards stops at text that no token ends in.
        self.tails = {p[i:]: False for p in self.rank for i in range(len(p))} | dict.fromkeys(self.rank, True)
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        # No token holds a line break, or goes on into a space or after a word's last letter.
        self.split = re.compile(r" *[^ \n]+| +|\n").findall
        self.split_words = re.compile(r" *(?:[^\w \n]|[_²])*[^\W_²]+| *(?:[^\w \n]|[_²])+| +|\n").findall

    def merge(self, text: str) -> list[str]:
        """The tokens of a short text: the best-ranked neighbours join first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(ranks)
            if best == np.inf:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, left: str, right: str) -> bool:
        """Whether `right` is a token of its own after the token `left`, or first if that is empty."""
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        found = self.pairs[left, right] = self.merge(left + right) == ([left, right] if left else [right])
        return found

    def learn(self, pieces: list[str]) -> None:
        """Remember the changes of the count at each character of sorted pieces.

        What a piece begins with in common with the one before it is kept.
        """
        tails, pairs = self.tails, self.pairs
        # By number of characters: the last token, the count, and the change to it.
        last, counts, changes = [""], [0], bytearray()
        before = ""
        for piece in pieces:
            shared = 0
            for a, b in zip(before, piece, strict=False):
                if a != b:
                    break
                shared += 1
            before = piece
            del last[shared + 1 :], counts[shared + 1 :], changes[shared:]
            for end in range(shared + 1, len(piece) + 1):
                begin = end - 1
                while begin >= 0:
                    token = piece[begin:end]
                    whole = tails.get(token)
                    if whole is None:
                        begin = -1
                        break
                    if whole:
                        fits = pairs.get((last[begin], token))
                        if fits is None:
                            fits = self.follows(last[begin], token)
                        if fits:
                            break
                    begin -= 1
                if begin >= 0:
                    count = counts[begin] + 1
                else:  # a character without a token is spelled in bytes
                    token = piece[end - 1]
                    count = counts[-1] + len(token.encode())
                changes.append((count - counts[-1]) & 0xFF)
                last.append(token)
                counts.append(count)
            self.known[piece] = bytes(changes)

    def changes(self, texts: list[str]) -> list[bytes]:
        """The change of the token count at each character of each text, as signed bytes.

        The first byte is for the space that the model puts before a text.
        """
        # The model writes spaces as ▁, so that both are the same to it.
        split = [self.split(" " + text.replace("▁", " ")) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        known = self.known
        missing = {p: self.split_words(p) for pieces in split for p in pieces if p not in known}
        self.learn(sorted({w for words in missing.values() for w in words if w not in known}))
        known.update((p, b"".join([known[w] for w in words])) for p, words in missing.items() if len(words) > 1)
        return [b"".join([known[p] for p in pieces]) for pieces in split]


@functools.lru_cache(maxsize=1)
def counter_of(model: bytes) -> PrefixCounter:
    """The counter of this Python worker; it goes on remembering from task to task."""
    return PrefixCounter(model)


def count_at(changes: bytes, characters: int) -> int:
    """The tokens of a text's first `characters` characters."""
    if characters <= 0 or not changes:
        return 0
    return int(np.frombuffer(changes[: characters + 1], np.int8).sum(dtype=np.int64))


def longest_within(changes: bytes, budget: int) -> int:
    """The most leading characters of a text that take at most `budget` tokens."""
    counts = np.cumsum(np.frombuffer(changes, np.int8), dtype=np.int64)[1:]
    fitting = np.flatnonzero(counts <= budget)
    return int(fitting[-1]) + 1 if len(fitting) and budget > 0 else 0


def add_prefix_counts(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """`docs` with `prefix_changes`, from which `count_at` and `longest_within` answer.

    One signed byte for the space that the model puts before a text, then one for
    each character: by how much the token count changes there. Null and empty texts
    have none. Repeated rows stay; a column of that name is replaced.
    """

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        counter = counter_of(model)

        def count(texts: pa.Array) -> list[pa.Array]:
            # What is remembered has no cycles; searching it for some takes a third of the time.
            gc.disable()
            try:
                return [pa.array(counter.changes([t or "" for t in texts.to_pylist()]), pa.binary())]
            finally:
                gc.enable()

        return count

    return add_columns(docs, [text], [T.StructField("prefix_changes", T.BinaryType())], start)


def answer_budgets(docs: DataFrame, budget: int, changes: str = "prefix_changes") -> DataFrame:
    """`docs` with `n_tokens`, `over_limit` and `fitting_chars`: how much of each text fits `budget` tokens."""

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        def answer(column: pa.Array) -> list[pa.Array]:
            tables = [c or b"" for c in column.to_pylist()]
            totals = [count_at(c, len(c)) for c in tables]
            fitting = [
                longest_within(c, budget) if n > budget else max(len(c) - 1, 0)
                for c, n in zip(tables, totals, strict=True)
            ]
            return [
                pa.array(totals, pa.int64()),
                pa.array([n > budget for n in totals], pa.bool_()),
                pa.array(fitting, pa.int64()),
            ]

        return answer

    fields = [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("over_limit", T.BooleanType()),
        T.StructField("fitting_chars", T.LongType()),
    ]
    return add_columns(docs, [changes], fields, start)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and how much of it fits a training window."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = add_prefix_counts(docs, model).withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)))
    return answer_budgets(counted.drop("text"), TOKEN_LIMIT).select(
        "doc_id", F.col("n_bytes").cast("long"), "n_tokens", "over_limit", "fitting_chars"
    )
