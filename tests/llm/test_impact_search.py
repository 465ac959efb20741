"""Ranked search against scores of every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from pitchside.llm import impact_search


def terms(text):
    found = re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def every_score(docs, items):
    counted = [(doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    n_docs, words = len(counted), sum(own.total() for _, own in counted)
    rows = []
    for item, text in items:
        scores = []
        for doc, own in counted:
            m, score = 100 - 90 + 90 * own.total() * n_docs // words, 0
            for term in set(terms(text)) & set(own):
                df = sum(term in other for _, other in counted)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * m))
            scores.append((-score, doc))
        best = [s for s in sorted(scores) if s[0] < 0][:10]
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)]
    return sorted(rows)


@pytest.mark.parametrize("bucket,first", [(4_096, 0.05), (16, 0.5)])
def test_equals_scoring_every_document(spark, monkeypatch, bucket, first):
    monkeypatch.setattr(impact_search, "BUCKET", bucket)
    monkeypatch.setattr(impact_search, "FIRST_SEARCHED", first)
    monkeypatch.setattr(impact_search, "BOUNDING_TERMS", 3)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)]

    def text(n):
        return " ".join(draw.choices(words, [1 / (i + 1) for i in range(60)], k=n))

    texts = [text(draw.randrange(1, 40)) for _ in range(150)] + [text(3000), None, "", "...", "É é Straße straße", "W1-w2_W3"]
    texts += ["w50 w51"] * 15
    docs = [(i, t, "x") for i, t in enumerate(texts)]
    items = [(i, text(12)) for i in range(12)] + [(20, None), (21, "?"), (22, "unknown"), (23, "é STRASSE Straße"), (24, "w50")]
    found = impact_search.search(
        spark.createDataFrame(docs, "doc_id long, text string, score string"), spark.createDataFrame(items, "item_id int, text string")
    )
    assert sorted(tuple(r) for r in found.collect()) == every_score([d[:2] for d in docs], items)


def test_items_in_several_passes_repeated_rows_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(2, "a b"), (2, "a b"), (None, "a b"), (1, "c")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a"), ("x", "a"), ("y", "c"), ("z", "b")], "item_id string, text string")
    whole = sorted(map(tuple, impact_search.search(docs, items).collect()))
    assert [row[:3] for row in whole] == [("x", 1, 2), ("x", 2, 2), ("x", 3, None), ("y", 1, 1), ("z", 1, 2), ("z", 2, 2), ("z", 3, None)]
    monkeypatch.setattr(impact_search, "ITEMS_TOGETHER", 1)
    assert sorted(map(tuple, impact_search.search(docs, items).collect())) == whole
    assert impact_search.search(docs.limit(0), items).count() == 0
    assert impact_search.search(docs, items.limit(0)).count() == 0
