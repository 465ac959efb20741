"""Exact copies against a grouping of all texts."""

import hashlib
import re
from collections import defaultdict

import pytest

from pitchside.llm import content_sort


def grouped(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc))
    return sorted(
        (doc, min(own)[1], len(own), doc == min(own)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, own in groups.items()
        for _, doc in own
    )


@pytest.mark.parametrize("part_rows", [1_000, 3])
def test_equals_a_grouping_of_all_texts(spark, monkeypatch, part_rows):
    monkeypatch.setattr(content_sort, "PART_ROWS", part_rows)
    same_start = "s" * 40
    texts = [None, "", " \t\r\n\x0b\f", "a b", "ab", "a  b", "A b", "a\xa0b", same_start + "1", same_start + "2", same_start + " 1"]
    texts += ["copy"] * 40 + ["co py"] * 3 + ["long " * 40_000, "long" * 40_000]
    rows = [(i, text, "other", 7) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string, kept int")
    found = content_sort.exact_copies(docs).collect()
    assert sorted(tuple(r) for r in found) == grouped([r[:2] for r in rows])


@pytest.mark.parametrize("part_rows", [1_000, 2])
def test_of_repeated_rows_one_stays_and_rows_without_id_go_last(spark, monkeypatch, part_rows):
    monkeypatch.setattr(content_sort, "PART_ROWS", part_rows)
    rows = [(5, "x y")] * 3 + [(None, "x y"), (7, "xy"), (None, "z"), (None, "z")]
    found = content_sort.exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r.doc_id is None, r.doc_id, r.group_size) for r in found if r.kept)
    assert kept == [(False, 5, 5), (True, None, 2)]
    assert {r.keep_id for r in found if r.group_size == 5} == {5}


def test_an_empty_table_has_no_rows(spark):
    assert content_sort.exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
