"""BPE encoding and decoding through a lexicon of the corpus's frequent words.

The words of all documents are counted; the most frequent ones are encoded once
and compiled into a minimal acyclic automaton, in which words share prefixes and
suffixes. Walking a word through it yields the word's number, and with it its
ids. Tasks memory-map the compiled file. Words outside it are split as the tokenizer
splits them, and their pieces merged exactly by its model.
"""

from __future__ import annotations

import functools
import gc
import json
import os
import re
import struct
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers

from pitchside.llm.batches import add_columns, file_system, small_batches, written
from pitchside.session import scratch_dir

# The most words in the compiled lexicon; the most frequent are kept.
LEXICON_WORDS = 200_000
# A longer word isn't looked up: it is rare, and would widen every lookup of its batch.
LONGEST_WORD = 48
# Pieces of words that one Python worker remembers the ids of.
REMEMBERED = 400_000
# Words of small batches whose counts a task sums before it hands them on; they take some tens of MB.
COUNTED = 1_000_000
# Texts that the tokenizer encodes at once: its result holds over 1 KB for each, besides the ids.
MERGED_TOGETHER = 4_096
# Stands between the ids of two words; no vocabulary is that large.
_BREAK_ID = 0xFFFFFFFF
_BREAK = struct.pack("<I", _BREAK_ID)

# Characters that the tokenizer lower-cases as Python does: Latin, Cyrillic without combining
# marks, common punctuation, kana, CJK ideographs and Hangul syllables. Words with others
# (combining marks, a Greek final sigma, ...) are looked up and encoded as they are written.
_UNUSUAL = re.compile(
    "[^\t-\r\x20-\x7e\x85\xa0-ɏЀ-҂Ҋ-ԯ‐-‧€"
    "ぁ-ゖァ-ヺ一-龥가-힣]"
)
# Python splits words at these characters, the tokenizer doesn't; texts with one are encoded whole.
_UNSURE_BREAK = re.compile("[\x1c-\x1f]")


# -- the automaton -------------------------------------------------------------------------


def compile_automaton(words: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The minimal acyclic automaton of distinct, sorted, non-empty words.

    Returns the sorted transition keys (state * 256 + byte), their target states,
    how many words sort before each transition's within its state, and for each
    state whether a word ends there. A word's number is the sum of the second over
    its path. State 0 is the start.
    """
    # The frozen states in order: whether a word ends there, then the bytes and the targets of its arcs.
    known: dict[bytes, int] = {}

    def packed(final: bool, letters: bytearray, targets: array) -> bytes:
        return bytes([final]) + letters + targets.tobytes()

    def close(path: list[list], letter: int) -> None:
        target = known.setdefault(packed(*path.pop()), len(known))
        path[-1][1].append(letter)
        path[-1][2].append(target)

    # The path of the last word.
    path: list[list] = [[False, bytearray(), array("I")]]
    last = b""
    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        for depth in range(len(last), shared, -1):
            close(path, last[depth - 1])
        path.extend([False, bytearray(), array("I")] for _ in word[shared:])
        path[-1][0] = True
        last = word
    for depth in range(len(last), 0, -1):
        close(path, last[depth - 1])

    # Targets are frozen before their sources, so one pass counts the words below each state.
    start = len(known)
    below, ends = np.zeros(start + 1, np.int64), np.zeros(start + 1, bool)
    keys, targets, skipped = array("q"), array("q"), array("q")
    for state, shape in enumerate(chain(known, [packed(*path[0])])):
        arcs = len(shape) // 5
        count = shape[0]
        for byte, target in zip(shape[1 : arcs + 1], array("I", shape[arcs + 1 :]), strict=True):
            keys.append((0 if state == start else state + 1) << 8 | byte)
            targets.append(target + 1)
            skipped.append(count)
            count += int(below[target])
        below[state] = count
        if state != start:
            ends[state + 1] = shape[0]
    order = np.argsort(np.array(keys, np.int64), kind="stable")
    return (
        np.array(keys, np.int64)[order],
        np.array(targets, np.int64)[order],
        np.array(skipped, np.int64)[order],
        ends,
    )


class Lexicon:
    """A compiled lexicon file: the automaton and the ids of its words by number."""

    def __init__(self, path: str):
        data = np.asarray(np.load(path, mmap_mode="r"))
        lengths = data[: data[0] + 1][1:]
        parts = np.split(data[data[0] + 1 :], np.cumsum(lengths)[:-1])
        self.keys, self.targets, self.skipped, self.ends, self.starts, self.ids = parts

    @staticmethod
    def write(path: str, encoded: dict[bytes, list[int]]) -> None:
        words = sorted(w for w in encoded if w)
        ids = [encoded[w] for w in words]
        starts = np.cumsum([0, *map(len, ids)])
        flat = np.fromiter(chain.from_iterable(ids), np.int64, starts[-1])
        parts = [*compile_automaton(words), starts, flat]
        header = [len(parts), *map(len, parts)]
        system, name = file_system(path)
        with system.open_output_stream(name, compression=None) as file:
            np.save(file, np.concatenate([np.array(header, np.int64), *(p.astype(np.int64) for p in parts)]))

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, -1 for those it doesn't hold; all words advance together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        number = np.full(len(words), -1, np.int64)
        live = np.flatnonzero((lengths > 0) & (lengths <= LONGEST_WORD))
        if not len(self.keys) or not len(live):
            return number
        width = int(lengths[live].max())
        letters = np.frombuffer(b"".join(words[i].ljust(width) for i in live), np.uint8).reshape(len(live), width)
        lengths, state, sums = lengths[live], np.zeros(len(live), np.int64), np.zeros(len(live), np.int64)
        row = np.arange(len(live))
        for depth in range(width):
            wanted = state << 8 | letters[row, depth]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            on = self.keys[at] == wanted
            at, row = at[on], row[on]
            state, sums = self.targets[at], sums[on] + self.skipped[at]
            done = lengths[row] == depth + 1
            ended = done & (self.ends[state] == 1)
            number[live[row[ended]]] = sums[ended]
            row, state, sums = row[~done], state[~done], sums[~done]
        return number

    def ids_of(self, number: int) -> bytes:
        """The ids of a word, as little-endian unsigned 32-bit integers."""
        return self.ids[self.starts[number] : self.starts[number + 1]].astype("<u4").tobytes()


# -- encoding ------------------------------------------------------------------------------


def _piece_pattern(tokenizer_json: str) -> regex.Pattern | None:
    """What the tokenizer cuts out of a text before it merges bytes, or a line break; None if it works otherwise."""
    steps = (json.loads(tokenizer_json).get("pre_tokenizer") or {}).get("pretokenizers") or []
    if [step["type"] for step in steps] != ["Split", "ByteLevel"]:
        return None
    cut, signs = steps
    kept = cut["behavior"] == "Removed" and cut["invert"] and "Regex" in cut["pattern"]
    if not kept or signs["add_prefix_space"] or signs["use_regex"]:
        return None
    return regex.compile(f"(?:{cut['pattern']['Regex']})|\n")


def _byte_signs() -> dict[int, str]:
    """The characters that stand for bytes in a byte-level vocabulary, where they differ from Latin-1."""
    signs = sorted(pre_tokenizers.ByteLevel.alphabet())
    own = {ord(s) for s in signs if ord(s) < 256}
    return dict(zip((b for b in range(256) if b not in own), signs[len(own) :], strict=True))


class WordEncoder:
    """Encodes texts word by word: remembered words, then the lexicon, then exact merging.

    For tokenizers that drop white space and never join across it, ignore case,
    and decode by joining the tokens with spaces.
    """

    def __init__(self, tokenizer_json: str, lexicon: Lexicon | None = None):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lexicon = lexicon
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.spaced = [s for s in self.special if len(s.split()) != 1 or s != s.strip()]
        self.known: dict[str, bytes] = {}
        self.pattern = _piece_pattern(tokenizer_json)
        self.model, self.signs = self.tokenizer.model, _byte_signs()
        self.pieces: dict[str, bytes] = {"\n": _BREAK}

    def merge(self, texts: list[str]) -> list[bytes]:
        found: list[bytes] = []
        for at in range(0, len(texts), MERGED_TOGETHER):
            encoded = self.tokenizer.encode_batch_fast(texts[at : at + MERGED_TOGETHER], add_special_tokens=False)
            found += [np.array(e.ids, "<u4").tobytes() for e in encoded]
        return found

    def merge_pieces(self, words: list[str]) -> list[bytes]:
        """The ids of lower-case words of usual characters, which the tokenizer would only cut up and merge."""
        cut = self.pattern.findall("\n".join(words))
        if len(self.pieces) > REMEMBERED:
            self.pieces = {"\n": _BREAK}
        new = set(cut).difference(self.pieces)
        for piece in new:
            signs = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.signs)
            merged = [token.id for token in self.model.tokenize(signs)]
            self.pieces[piece] = struct.pack(f"<{len(merged)}I", *merged)
        raw = b"".join(map(self.pieces.__getitem__, cut))
        # Scripts without spaces have pieces as long as paragraphs, which hardly come again.
        for piece in new:
            if len(piece) > LONGEST_WORD:
                del self.pieces[piece]
        breaks = 4 * np.flatnonzero(np.frombuffer(raw, "<u4") == _BREAK_ID)
        return [raw[a:b] for a, b in zip([0, *(breaks + 4).tolist()], [*breaks.tolist(), len(raw)], strict=True)]

    def look_up(self, words: list[str], unusual: set[str]) -> list[bytes]:
        """The ids of words that aren't remembered; those in the lexicon are from now on.

        The `unusual` go to the tokenizer as they are.
        """
        found: list[bytes] = [b""] * len(words)
        missing = range(len(words))
        if self.lexicon is not None:
            numbers = self.lexicon.find([w.encode() for w in words])
            held = np.flatnonzero(numbers >= 0)
            for i, number in zip(held.tolist(), numbers[held].tolist(), strict=True):
                found[i] = self.known[words[i]] = self.lexicon.ids_of(number)
            missing = np.flatnonzero(numbers < 0).tolist()
        whole = [i for i in missing if self.pattern is None or words[i] in unusual]
        if whole:
            missing = sorted(set(missing).difference(whole))
        for own, merge in ((whole, self.merge), (missing, self.merge_pieces)):
            if own:
                for i, ids in zip(own, merge([words[i] for i in own]), strict=True):
                    found[i] = ids
        return found

    def _keeps_case(self, text: str, lower: str) -> bool:
        return bool(_UNUSUAL.search(text)) or any(s in lower for s in self.special)

    def _lower(self, text: str, unusual: set[str]) -> str:
        """The text, lower-cased where that doesn't change its ids; adds the other words to `unusual`."""
        lower = text.lower()
        if not self._keeps_case(text, lower):
            return lower
        words = text.split()
        kept = {w for w in words if self._keeps_case(w, w.lower())}
        unusual |= kept
        return " ".join([w if w in kept else w.lower() for w in words])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers.

        All texts are split as one column, so that each different word is looked up once.
        """
        unusual: set[str] = set()
        whole = {i for i, t in enumerate(texts) if _UNSURE_BREAK.search(t) or any(s in t for s in self.spaced)}
        lower = pa.array(["" if i in whole else self._lower(t, unusual) for i, t in enumerate(texts)], pa.large_string())
        split = pc.utf8_split_whitespace(lower)
        column = split.flatten().dictionary_encode()
        words = column.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, words))
        new = [i for i, own in enumerate(found) if own is None]
        for i, own in zip(new, self.look_up([words[i] for i in new], unusual), strict=True):
            found[i] = own

        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        at = column.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        raw = ids[np.repeat(starts[at] - ends[:-1], sizes[at]) + np.arange(ends[-1])].tobytes()
        bounds = (4 * ends[split.offsets.to_numpy()]).tolist()
        return [
            self.merge([text])[0] if i in whole else raw[begin:end]
            for i, (text, begin, end) in enumerate(zip(texts, bounds[:-1], bounds[1:], strict=True))
        ]


class Decoder:
    """Decodes ids by joining their tokens with spaces, as a tokenizer without decoder does."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        if tokenizer.decoder is not None:
            raise ValueError("the tokenizer has a decoder of its own; decode with it")
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = [tokenizer.id_to_token(i) or "" for i in range(size)]

    def decode(self, ids: bytes) -> str:
        tokens = self.tokens
        return " ".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, lexicon_path: str) -> WordEncoder:
    """The encoder of this Python worker; it goes on remembering from task to task."""
    return WordEncoder(tokenizer_json, Lexicon(lexicon_path))


@functools.lru_cache(maxsize=1)
def _decoder(tokenizer_json: str) -> Decoder:
    return Decoder(tokenizer_json)


# -- Spark ---------------------------------------------------------------------------------


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each lower-cased, white-space separated word occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words are counted for a new lexicon; what this worker remembers of another one only takes memory.
        _encoder.cache_clear()
        held: list[pa.Table] = []

        def summed() -> list[pa.RecordBatch]:
            found = pa.concat_tables(held).group_by("word", use_threads=False).aggregate([("n", "sum")])
            held.clear()
            return found.select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches()

        for batch in small_batches(batches):
            words = pc.utf8_split_whitespace(pc.utf8_lower(batch.column(0))).flatten()
            held.append(pa.Table.from_arrays(words.value_counts().flatten(), names=["word", "n"]))
            if sum(map(len, held)) > COUNTED:
                yield from summed()
        if held:
            yield from summed()

    counted = docs.select(F.col(f"`{text}`")).mapInArrow(run, "word string, n long")
    return counted.filter("word != ''").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, size: int) -> DataFrame:
    """The most frequent `word`s of `word_counts` that occur again, at most `size` of them.

    Words are taken by classes of similar frequency, so that none need be sorted.
    """
    again = counts.filter((F.col("n") > 1) & (F.octet_length("word") <= LONGEST_WORD))
    again = written(again.select("word", F.floor(8 * F.log2("n")).alias("frequency")), "word-counts")
    left, least = size, None
    # At most 8 * 63 classes, however many words.
    for row in again.groupBy("frequency").count().orderBy(F.desc("frequency")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row["frequency"]
    return again.filter(F.col("frequency") >= F.lit(least)).select("word")


def build_lexicon(docs: DataFrame, tokenizer_json: str, text: str = "text", size: int = LEXICON_WORDS) -> str:
    """Compile up to `size` of the most frequent words in a task and send the file to every executor.

    Returns the name under which tasks find the file. It is kept in the shared
    checkpoint folder, and Spark also sends it to executors that join later.
    """
    folder = scratch_dir(docs.sparkSession, "lexicon")

    def compile_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoder.cache_clear()
        frequent = [word for batch in batches for word in batch.column(0).to_pylist()]
        ids = (np.frombuffer(own, "<u4").tolist() for own in WordEncoder(tokenizer_json).merge(frequent))
        # A repeated task writes a file of its own.
        path = f"{folder}-{uuid.uuid4().hex}.npy"
        Lexicon.write(path, dict(zip((w.encode() for w in frequent), ids, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array([path])], names=["path"])

    frequent = frequent_words(word_counts(docs, text), size)
    made = frequent.repartition(1).mapInArrow(compile_words, "path string").first()
    if made is None:
        # No word occurs again, and Spark runs no task without rows.
        path = f"{folder}.npy"
        Lexicon.write(path, {})
    else:
        path = made["path"]
    docs.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[1]


def encode_texts(docs: DataFrame, tokenizer_json: str, text: str = "text", size: int = LEXICON_WORDS) -> DataFrame:
    """`docs` with `token_ids`: each text's ids, as little-endian unsigned 32-bit integers.

    Exactly the ids that the tokenizer gives for the whole text without added
    special tokens. A null or empty text has no ids. Repeated rows stay; a column
    that already has the new name is replaced. If that is the column of the texts,
    they needn't travel back from the Python workers.
    """
    lexicon = build_lexicon(docs, tokenizer_json, text, size)

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        # Spark runs a task on each core; the tokenizer must not start threads beside them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(tokenizer_json, SparkFiles.get(lexicon))

        def encode(texts: pa.Array) -> list[pa.Array]:
            # What is remembered has no cycles to search for.
            gc.disable()
            try:
                return [pa.array(encoder.encode([t or "" for t in texts.to_pylist()]), pa.binary())]
            finally:
                gc.enable()

        return encode

    return add_columns(docs, [text], [T.StructField("token_ids", T.BinaryType())], start)


def decode_ids(docs: DataFrame, tokenizer_json: str, ids: str = "token_ids") -> DataFrame:
    """`docs` with `decoded`: the text of each row's ids; no ids, or null, give the empty text."""

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        decoder = _decoder(tokenizer_json)
        return lambda found: [pa.array([decoder.decode(i or b"") for i in found.to_pylist()], pa.string())]

    return add_columns(docs, [ids], [T.StructField("decoded", T.StringType())], start)


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """A tokenizer file's text, from `folder` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids and their decoding, as counts and digests."""
    tokenizer = tokenizer_text("word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.col("text").alias("token_ids"))
    encoded = encode_texts(docs, tokenizer, text="token_ids")
    return decode_ids(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
