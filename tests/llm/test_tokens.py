"""Encoding, decoding and counting against the tokenizer libraries."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark import SparkFiles
from tokenizers import Tokenizer

from pitchside.llm import packing, prefix_counts, word_lexicon

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="needs the tokenizer files")
TEXTS = [None, "", " ", "The cat's  hat\n", "<|endoftext|>x", "naïve ½ ①", "<|ENDOFTEXT|> A", "你好。 Ça 😀→ वह ΣΑΣ", "ΌΣΟΣ", "é", "ab" * 3000, "中文 한글 カナ", "▁ ▁a", "The cat's  hat\n"]


def odd_texts(n):
    """Invented strings that mix scripts, spaces, marks and special tokens."""
    draw, letters = random.Random(3), "aB'sStdé ßÉ²½٣3_-!«中カ한İΣ\x1c\x85\xa0\n▁ÀА́…—<s>"
    return ["".join(draw.choice(letters) for _ in range(draw.randint(0, 14))) for _ in range(n)]


def test_ids_and_decoding_equal_the_library(spark):
    library = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    text = word_lexicon.tokenizer_text("word_bpe_49k.json", FOLDER)
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS + odd_texts(300))]
    docs = spark.createDataFrame(rows, "doc_id int, text string, Token_IDs string")
    found = word_lexicon.decode_ids(word_lexicon.encode_texts(docs, text, size=5), text).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids, row.text
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_only_words_with_unusual_characters_are_encoded_anew(monkeypatch):
    encoder = word_lexicon.WordEncoder(word_lexicon.tokenizer_text("word_bpe_49k.json", FOLDER))
    encoder.encode(["some plain words"])
    merge, sent = encoder.merge, []
    monkeypatch.setattr(encoder, "merge", lambda texts: sent.extend(texts) or merge(texts))
    text = "Some words。 PLAIN 😀 words"
    assert encoder.encode([text]) == merge([text])
    assert sorted(sent) == ["words。", "😀"]


def test_many_words_are_encoded_a_few_at_a_time(monkeypatch):
    encoder = word_lexicon.WordEncoder(word_lexicon.tokenizer_text("word_bpe_49k.json", FOLDER))
    words = [f"word{i}" for i in range(7)]
    whole, sizes = encoder.merge(words), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return library.encode_batch_fast(texts, **options)

    library = encoder.tokenizer
    monkeypatch.setattr(encoder, "tokenizer", Counting())
    monkeypatch.setattr(word_lexicon, "MERGED_TOGETHER", 3, raising=False)
    assert encoder.merge(words) == whole
    assert sizes == [3, 3, 1]


def test_lexicon_takes_the_most_frequent_words_that_occur_again(spark):
    counts = spark.createDataFrame([("a", 90), ("b", 40), ("c", 40), ("d", 2), ("e", 1), ("x" * 60, 99)], "word string, n long")
    for size, words in [(0, ""), (1, "a"), (2, "a"), (3, "abc"), (9, "abcd")]:
        assert sorted(r.word for r in word_lexicon.frequent_words(counts, size).collect()) == list(words)
    assert word_lexicon.frequent_words(counts.limit(0), 3).count() == 0


def test_lexicon_is_compiled_in_a_task(spark, monkeypatch):
    text = word_lexicon.tokenizer_text("word_bpe_49k.json", FOLDER)
    docs = spark.createDataFrame([("the cat and the hat",), ("The  hat",), (None,), ("",)], "text string")
    assert {r.word: r.n for r in word_lexicon.word_counts(docs).collect()} == {"the": 3, "hat": 2, "cat": 1, "and": 1}
    own = {"merge": word_lexicon.WordEncoder.merge, "process": os.getpid()}

    def merge(encoder, texts):
        assert os.getpid() != own["process"], "words must not be encoded in Spark's driver"
        return own["merge"](encoder, texts)

    monkeypatch.setattr(word_lexicon.WordEncoder, "merge", merge)
    lexicon = word_lexicon.Lexicon(SparkFiles.get(word_lexicon.build_lexicon(docs, text)))
    assert lexicon.find([b"the", b"hat", b"cat"]).tolist() == [1, 0, -1]
    for none in (docs.limit(0), docs.filter("text = ''")):
        assert word_lexicon.Lexicon(SparkFiles.get(word_lexicon.build_lexicon(none, text))).find([b"the"]).tolist() == [-1]


def test_automaton_numbers_words_in_order(tmp_path):
    words = sorted(f"{a}{b}{c}".encode() for a in ("", "un", "re") for b in ("do", "tie", "pack") for c in ("", "ing", "s"))
    word_lexicon.Lexicon.write(str(tmp_path / "words.npy"), {w: [i, i + 1] for i, w in enumerate(words)})
    lexicon = word_lexicon.Lexicon(str(tmp_path / "words.npy"))
    assert lexicon.find(words).tolist() == list(range(len(words)))
    assert lexicon.find([b"", b"u", b"undoin", b"doingx", b"zzz"]).tolist() == [-1] * 5
    assert np.frombuffer(lexicon.ids_of(4), "<u4").tolist() == [4, 5]
    assert len(lexicon.ends) < 20  # endings are shared


def test_every_prefix_count_equals_the_library():
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = odd_texts(300) + ["The quick, brown fox.  Jumps!"]
    for text, changes in zip(texts, prefix_counts.PrefixCounter(model).changes(texts), strict=True):
        counts = [len(library.encode(text[:i])) for i in range(len(text) + 1)]
        assert [prefix_counts.count_at(changes, i) for i in range(len(text) + 1)] == counts
        assert prefix_counts.longest_within(changes, 3) == max(i for i, n in enumerate(counts) if n <= 3)


def test_packed_sequences_restore_the_documents(spark):
    draw = random.Random(1)
    docs = {i: np.array([draw.randrange(1, 999) for _ in range(draw.choice([0, 1, 7, 8, 9, 40]))], "<u4") for i in range(60)}
    rows = [(i, ids.tobytes()) for i, ids in docs.items()] + [(99, None)]
    restored = {}
    for row in packing.pack(spark.createDataFrame(rows, "doc_id long, token_ids binary"), tokens=8).collect():
        ids, positions = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.positions, "<u4")
        ends = row.cumulative_lengths
        assert len(ids) == len(positions) == 8 and ends[0] == 0
        for doc, at, a, b in zip(row.doc_ids, row.offsets, ends[:-1], ends[1:], strict=True):
            assert positions[a:b].tolist() == list(range(b - a))
            restored.setdefault(doc, {})[at] = ids[a:b]
    for i, ids in docs.items():
        parts = [p for _, p in sorted(restored.get(i, {}).items())]
        assert b"".join(p.tobytes() for p in parts) == ids.tobytes()


def test_best_fit_takes_the_least_sufficient_room():
    lengths = [7, 5, 3, 2, 2, 1]
    assert best(lengths) == [[7, 3], [5, 2, 2, 1]]


def best(lengths):
    return [[lengths[i] for i in sequence] for sequence in packing.best_fit(lengths, 10)]
