"""Find and remove passages of benchmark items in training texts.

The items' words are compiled into one suffix automaton. A document's words then
stream through it once, which tracks the longest run of words that also stands in an
item. Where the run reaches a whole window, the words under it are contaminated.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.llm.batches import add_columns, written

# Consecutive words of an item that count as copied from it.
WINDOW = 13
# A document is contaminated if at least one in so many of its words is copied.
ONE_IN = 20
# Item words compiled into one automaton, which is sent to every task and takes some
# hundred bytes a word; a larger suite is scanned in several passes.
AUTOMATON_WORDS = 200_000

# Lower-cases A-Z and turns every other ASCII character than letters and digits into a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """A text's words: runs of ASCII letters and digits and of all other non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class SuffixAutomaton:
    """All runs of words of a set of items, and the windows by which items are recognised."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        coded = [(item, [self.numbers.setdefault(w, len(self.numbers)) for w in words]) for item, words in items]
        for _, codes in coded:
            state = 0
            for code in codes:
                state = self._extend(state, code)
        # For each state with a run of a whole window: the items that hold it.
        self.items: dict[int, set[str]] = {}
        # Items shorter than a window, by (state, words) of their whole text.
        self.short: dict[int, list[tuple[int, str]]] = {}
        for item, codes in coded:
            self._mark(item, codes)
        # The nearest state on the way to the start, itself included, where a short item ends.
        self.nearest_short = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.nearest_short[state] = state if state in self.short else self.nearest_short[self.link[state]]

    def _extend(self, last: int, code: int) -> int:
        """Append a word after the run of state `last`; the state of the longer run."""
        follow, link, length = self.next, self.link, self.length
        known = follow[last].get(code)
        if known is not None and length[known] == length[last] + 1:
            return known
        if known is None:
            state = len(follow)
            follow.append({})
            link.append(0)
            length.append(length[last] + 1)
            while last != -1 and code not in follow[last]:
                follow[last][code] = state
                last = link[last]
            if last == -1:
                return state
            known = follow[last][code]
            if length[known] == length[last] + 1:
                link[state] = known
                return state
        else:
            state = -1
        copy = len(follow)
        follow.append(dict(follow[known]))
        link.append(link[known])
        length.append(length[last] + 1)
        link[known] = copy
        if state != -1:
            link[state] = copy
        while last != -1 and follow[last].get(code) == known:
            follow[last][code] = copy
            last = link[last]
        return copy if state == -1 else state

    def _mark(self, item: str, codes: list[int]) -> None:
        state = matched = 0
        for code in codes:
            state, matched = self.next[state][code], matched + 1
            if matched > self.window:
                matched = self.window
            while self.length[self.link[state]] >= matched:
                state = self.link[state]
            if matched == self.window:
                self.items.setdefault(state, set()).add(item)
        if 0 < len(codes) < self.window:
            self.short.setdefault(state, []).append((len(codes), item))

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The spans of words [begin, end) copied from items, in order and apart, and those items."""
        follow, link, length, window = self.next, self.link, self.length, self.window
        nearest_short, get = self.nearest_short, self.numbers.get
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = matched = 0
        for at, code in enumerate(map(get, words)):
            if code is None:
                state = matched = 0
                continue
            there = follow[state].get(code)
            while there is None and state:
                state = link[state]
                matched = length[state]
                there = follow[state].get(code)
            if there is None:
                continue
            state = there
            matched += 1
            begin = at + 1
            if matched >= window:
                matched = window
                while length[link[state]] >= window:
                    state = link[state]
                items |= self.items[state]
                begin -= window
            short = nearest_short[state]
            while short > 0:
                for size, item in self.short[short]:
                    if size <= matched:
                        items.add(item)
                        begin = min(begin, at + 1 - size)
                short = nearest_short[link[short]]
            if begin <= at:
                while spans and spans[-1][1] >= begin:
                    begin = min(begin, spans.pop()[0])
                spans.append((begin, at + 1))
        return spans, items


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterable[list[tuple[str, list[bytes]]]]:
    """The items in blocks of at most AUTOMATON_WORDS words, or of one item."""
    block, size = [], 0
    rows = items.select(F.col(f"`{item_id}`").cast("string"), F.col(f"`{text}`")).distinct()
    for item, value in rows.toLocalIterator():
        words = words_of(value)
        if block and size + len(words) > AUTOMATON_WORDS:
            yield block
            block, size = [], 0
        if words:
            block.append((item or "", words))
            size += len(words)
    if block:
        yield block


_SPANS = T.ArrayType(T.ArrayType(T.IntegerType()))
_FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("copied_spans", _SPANS),
    T.StructField("copied_items", T.ArrayType(T.StringType())),
]


def find_copied(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """`docs` with the number of words, the spans of words copied from items, and those items.

    Adds `n_words`, `copied_spans` ([begin, end) word positions, in order and apart)
    and `copied_items` (ids as text, sorted), replacing columns of these names. A null
    text has no words; items without words match nothing; an item without an id counts
    under the empty id; repeated items count once.
    """
    sc = docs.sparkSession.sparkContext

    def scan_with(frame: DataFrame, block: list[tuple[str, list[bytes]]], first: bool) -> DataFrame:
        shared = sc.broadcast(SuffixAutomaton(block, window))

        def start() -> Callable[..., list[pa.Array]]:
            automaton = shared.value

            def scan(texts: pa.Array, *earlier: pa.Array) -> list[pa.Array]:
                before = zip(*(c.to_pylist() for c in earlier), strict=True) if earlier else None
                sizes, spans, found = [], [], []
                for value in texts.to_pylist():
                    words = words_of(value)
                    own_spans, own_items = automaton.scan(words)
                    if before is not None:
                        old_spans, old_items = next(before)
                        own_spans = _union([*map(tuple, old_spans), *own_spans])
                        own_items |= set(old_items)
                    sizes.append(len(words))
                    spans.append([list(s) for s in own_spans])
                    found.append(sorted(own_items))
                return [
                    pa.array(sizes, pa.int64()),
                    pa.array(spans, pa.list_(pa.list_(pa.int32()))),
                    pa.array(found, pa.list_(pa.string())),
                ]

            return scan

        return add_columns(frame, [text] if first else [text, "copied_spans", "copied_items"], _FIELDS, start)

    out = None
    for block in _blocks(items, item_id, item_text):
        # Each further block is a pass of its own, so that a task holds one automaton.
        out = scan_with(docs, block, True) if out is None else scan_with(written(out, "scanned"), block, False)
    return scan_with(docs, [], True) if out is None else out


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((begin, end))
    return out


def n_copied() -> F.Column:
    """The number of copied words of a row of `find_copied`."""
    sizes = F.transform("copied_spans", lambda s: (s[1] - s[0]).cast("long"))
    return F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)


def is_contaminated(one_in: int = ONE_IN) -> F.Column:
    """Whether at least one in `one_in` words of a row of `find_copied` is copied."""
    return (n_copied() > 0) & (n_copied() * one_in >= F.col("n_words"))


def remove_copied(
    found: DataFrame, text: str = "text", longest: int = WINDOW, one_in: int = ONE_IN
) -> DataFrame:
    """The rows of `find_copied` with copied passages cut out of their texts.

    A passage goes if it has more than `longest` words, and every passage goes where
    copied words make up at least one in `one_in`. Other text stays as it is,
    byte by byte; null stays null.
    """

    def start() -> Callable[..., list[pa.Array]]:
        def clean(texts: pa.Array, spans: pa.Array, sizes: pa.Array) -> list[pa.Array]:
            rows = zip(texts.to_pylist(), spans.to_pylist(), sizes.to_pylist(), strict=True)
            return [pa.array([_cut(t, s, n, longest, one_in) if s else t for t, s, n in rows], pa.string())]

        return clean

    columns = found.columns
    field = T.StructField(text, T.StringType())
    return add_columns(found, [text, "copied_spans", "n_words"], [field], start).select(*(f"`{c}`" for c in columns))


def _cut(text: str, spans: list[list[int]], n_words: int, longest: int, one_in: int) -> str:
    covered = one_in * sum(end - begin for begin, end in spans) >= n_words
    raw = text.encode()
    words = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_WORD_BYTES))]
    kept, at = [], 0
    for begin, end in spans:
        if covered or end - begin > longest:
            kept.append(raw[at : words[begin][0]])
            at = words[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, in which, and what is left without it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return remove_copied(find_copied(docs, items)).select(
        "doc_id",
        "n_words",
        n_copied().alias("n_hit"),
        F.size("copied_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("copied_items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        F.sha2(F.col("text").cast("binary"), 256).alias("cleaned_sha256"),
    )
