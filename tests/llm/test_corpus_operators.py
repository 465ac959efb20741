"""Decontamination, language, quality, archives, neighbours, preferences and the pipeline on small tables."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pitchside.llm import decontamination, language_id, neighbour_graph, preferences, quality, warc
from pitchside.session import scratch_dir

DOCS = "doc_id long, text string, lang string, accepted int, n_words string"


def table(spark, scale, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, f"{name}.parquet"))


# -- decontamination


def copied_by_windows(text, items):
    words = decontamination.words_of(text)
    hit, found = set(), set()
    for item, value in items:
        own = decontamination.words_of(value)
        size = min(13, len(own))
        for window in {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else ():
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) == window:
                    hit.update(range(i, i + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block", [200_000, 20])
def test_copied_words_equal_a_search_for_every_window(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", block)
    long = " ".join(f"w{i % 17}" for i in range(40))
    items = [(1, long), (2, "Short, item"), (3, "item"), (4, None), (5, "..."), (6, long), (7, "w0 w1 w2 q " * 5)]
    texts = [None, "", "a SHORT item!", long, f"x {long[:60]} y", "w0 w1 w2 q " * 4, "item " * 9, "é w3 " * 20]
    docs = spark.createDataFrame([(i, t, None, 0, "") for i, t in enumerate(texts)], DOCS)
    found = decontamination.find_copied(docs, spark.createDataFrame(items, "item_id int, text string"))
    for row in found.withColumn("n", decontamination.n_copied()).collect():
        assert (row.n_words, row.n, row.copied_items) == copied_by_windows(row.text, items), row.text


def test_removing_passages_leaves_other_text_alone(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    docs = spark.createDataFrame([(1, f"Before, {passage}; after."), (2, "Clean — text.")], "doc_id int, text string")
    found = decontamination.find_copied(docs, spark.createDataFrame([(1, passage)], "item_id int, text string"))
    assert [r.text for r in decontamination.remove_copied(found).orderBy("doc_id").collect()] == ["Before, ; after.", "Clean — text."]


def test_long_passages_are_cut_from_documents_that_count_as_clean(spark, tmp_path):
    passage, rest = " ".join(f"w{i}" for i in range(15)), " other" * 400
    spark.createDataFrame([(1, passage + rest)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    (row,) = decontamination.contaminated_documents(spark, str(tmp_path)).collect()
    assert (row.n_hit, row.contaminated) == (15, False)
    assert row.cleaned_sha256 == hashlib.sha256(rest.encode()).hexdigest()


# -- language and quality


def test_languages_of_unseen_documents(spark):
    docs = table(spark, "sf0.01", "documents")
    models = language_id.train(docs.filter("doc_id % 2 = 0"))
    found = language_id.identify(docs.filter("doc_id % 2 = 1"), models).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert np.mean([r.accepted for r in found]) > 0.99
    odd = spark.createDataFrame([(1, None), (2, "123 !"), (3, "qzxv jkqw xzzq vvkj qqxz jwqk zxqv " * 4)], "i int, text string")
    assert [(r.lang_pred == "und", r.accepted) for r in language_id.identify(odd, models).orderBy("i").collect()] == [
        (True, False),
        (True, False),
        (False, False),
    ]


def test_languages_with_few_texts_are_learned_and_accepted(spark):
    # Invented texts: one for each of 40 languages, one with 300 copies of each text, and a large language.
    rows = [(f"{chr(0x4E00 + 50 * i)}{chr(0x4E01 + 50 * i)}{chr(0x4E02 + 50 * i)} " * 3, f"single{i:02}") for i in range(40)]
    rows += [("много копий этого текста", "copied"), ("и этого текста тоже", "copied")] * 300
    rows += [(f"the same few words {chr(97 + i % 26)} and {chr(97 + i // 26)} again and again", "large") for i in range(400)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    models = language_id.train(docs, documents=100)
    assert models.languages == sorted({lang for _, lang in rows})
    found = language_id.identify(docs.distinct(), models).collect()
    assert all(r.lang == r.lang_pred and r.accepted for r in found)


def surprise(text, texts, letters):
    """The mean cross-entropy of a text under interpolated Kneser-Ney counts of `texts`."""
    ngrams = language_id.Letters().ngrams
    counts = Counter(g for t in texts for g in ngrams(t).tolist())
    orders = [counts]
    for order in range(language_id.ORDER - 1, 0, -1):
        orders.append(Counter(g % (1 << 16 * order) for g in orders[-1]))
    chances = dict.fromkeys(ngrams(text).tolist(), 1 / letters)
    for order, own in enumerate(reversed(orders), 1):
        once, twice = (sum(n == k for n in own.values()) for k in (1, 2))
        discount = once / (once + 2 * twice) if once else 0.5
        total, kinds = Counter(), Counter(g >> 16 for g in own)
        for g, n in own.items():
            total[g >> 16] += n
        for g, shorter in chances.items():
            part = g % (1 << 16 * order)
            if of := total[part >> 16]:
                chances[g] = (max(own[part] - discount, 0) + discount * kinds[part >> 16] * shorter) / of
    return -np.mean([np.log(chances[g]) for g in ngrams(text).tolist()])


def test_models_hold_every_sequence_of_a_script_with_many_letters(spark):
    draw = np.random.default_rng(1)
    # Invented texts of random ideographs, with far more different sequences than an alphabet has.
    texts = ["".join(map(chr, 0x4E00 + (draw.random(9_000) ** 3 * 3_000).astype(int))) for _ in range(22)]
    docs = spark.createDataFrame([*((t, "many") for t in texts), ("a few letters", "few")], "text string, lang string")
    models = language_id.train(docs)
    for row in language_id.identify(docs.filter("lang = 'many'").limit(3), models).collect():
        assert row.lang_pred == "many"
        assert row.entropy == pytest.approx(surprise(row.text, texts, models.letters), rel=1e-4)


def test_quality_agrees_with_labels_it_never_saw(spark):
    docs = table(spark, "sf0.01", "documents").select("doc_id", "text")
    labels = table(spark, "sf0.01", "labels").select("doc_id", "quality").dropna().withColumnRenamed("quality", "label")
    found = quality.score(docs, quality.train(docs)).join(labels, "doc_id").collect()
    assert np.mean([r.accepted == bool(r.label) for r in found]) > 0.97
    assert np.mean([r.accepted for r in found if r.label]) > 0.99


def test_models_of_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    one = spark.createDataFrame([(1, "some text", "en", 0, ""), (2, None, None, 0, "")], DOCS)
    assert [r.lang_pred for r in language_id.identify(one, language_id.train(none)).collect()] == ["und", "und"]
    assert quality.score(one, quality.train(none)).count() == 2


def test_much_copied_bad_texts_train_the_scorer_once(spark):
    # Invented texts: four bad ones with 200 copies each among 400 different good ones.
    bad = [f"{mark * 3} 12 {mark}{mark} BUY {mark} NOW{mark} " * 6 for mark in "#$%@"]
    good = [" ".join(f"{chr(97 + (i * j) % 26)}word{chr(97 + j)}{i}" for j in range(20)) for i in range(400)]
    docs = spark.createDataFrame([(t,) for t in [*bad * 200, *good]], "text string")
    seen = [row.text for row in quality.training_texts(docs, documents=40).collect()]
    weights = quality.train(docs, documents=40)
    assert len(seen) == len(set(seen)) < 60
    assert set(bad) <= set(seen)
    assert {r.text for r in quality.score(docs, weights).filter("accepted").collect()} == set(good)


# -- archives


def archived(spark, pages):
    records = warc.mark_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    archives = warc.write_archives(records, scratch_dir(spark, "test-streams"))
    return warc.read_records(warc.normalise(archives, scratch_dir(spark, "test-warc"))).collect()


def test_archives_return_every_page(spark):
    large = "é" * 600
    pages = [(1, "u", large), (2, "u", large), (3, None, large), (4, "u", None), (5, "a\nb", "small"), (6, "u", "small"), (7, "u", "WARC/1.1\r\n\r\n" * 9)]
    found = {r.page_id: r for r in archived(spark, pages)}
    assert len(found) == len(pages)
    for page, _, html in pages:
        row, payload = found[page], (html or "").encode()
        assert (row.record_type, row.refers_to) == (("revisit", 3) if page in (1, 2) else ("response", None))
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())


def test_archives_of_pages_without_or_with_repeated_ids(spark):
    large, long = "a" * 1000, "b" * 3_000_000
    pages = [(None, None, large), (None, "u", large), (1, "u", large), (1, "u", large), (1, "v", long), (2, "u", large), (2, "u", large)]
    found = sorted((r.page_id or 0, r.payload_bytes, r.refers_to or 0) for r in archived(spark, pages))
    assert found == [(0, 1000, 0), (0, 1000, 0), (1, 1000, 2), (1, 1000, 2), (1, 3_000_000, 0), (2, 1000, 0), (2, 1000, 0)]
    assert archived(spark, []) == []


# -- neighbours


def test_neighbours_against_all_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(900, 16)))]
    vectors += [(1000 + i, vectors[0][1]) for i in range(30)]
    vectors += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0, None] * 8), (2004, [1.0, 2.0])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbour_graph.nearest_neighbours(df, df.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    ids = np.array([i for i, _ in vectors[:930]])
    unit = np.array([v for _, v in vectors[:930]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    queries, hits = np.flatnonzero(ids % 50 == 0), 0
    for q in queries:
        cosines = np.round(unit @ unit[q], 12)
        best = [int(ids[i]) for i in np.lexsort((ids, -cosines)) if i != q][:5]
        hits += len(set(best) & set(found[int(ids[q])]))
    assert set(found) == {int(ids[q]) for q in queries}
    assert found[0] == [1000, 1001, 1002, 1003, 1004]
    assert hits / (5 * len(queries)) >= 0.9


def test_queries_are_searched_in_blocks(spark, monkeypatch):
    draw = np.random.default_rng(3)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(draw.normal(size=(300, 8)))], "vec_id long, embedding array<double>")
    whole = neighbour_graph.nearest_neighbours(df, df).collect()
    monkeypatch.setattr(neighbour_graph, "BLOCK_QUERIES", 50)
    assert sorted(neighbour_graph.nearest_neighbours(df, df).collect()) == sorted(whole)
    dealt, blocks = neighbour_graph.in_blocks(df.withColumnRenamed("vec_id", "id"), 50)
    sizes = [r["count"] for r in dealt.groupBy("block").count().collect()]
    assert len(sizes) == blocks == 6 and max(sizes) < 100


# -- preferences


def test_shared_turns_become_the_prompt(spark):
    # Invented turns.
    a, b, c = ("user", "Hi"), ("assistant", "Yes"), ("assistant", None)
    pairs = [(1, [a, b], [a, c]), (2, [a, b], [a, b]), (3, None, [b]), (4, [a], [a, b]), (5, [], [])]
    turns = "array<struct<role:string,text:string>>"
    df = spark.createDataFrame(pairs, f"id int, chosen {turns}, rejected {turns}")
    found = {r.id: r for r in preferences.format_preferences(df).collect()}
    assert found[1].prompt == "<|user|>\nHi\n"
    assert [tuple(p) for p in found[1].chosen_completion] == [("<|assistant|>\n", False), ("Yes\n", True)]
    assert [p.text for p in found[1].rejected_completion] == ["<|assistant|>\n", "\n"]
    assert [found[i].shared_turns for i in range(1, 6)] == [1, 2, 0, 1, 0]
    assert found[2].chosen_completion == found[2].rejected_completion == found[4].chosen_completion == []


# -- pipeline
