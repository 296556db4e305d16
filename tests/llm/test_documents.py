"""Corpus operators on small invented texts, against brute force and held-out rows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_copies, mix_to_target_weights
from panelcast.llm.benchmark_overlap import find_benchmark_items
from panelcast.llm.components import connected_components
from panelcast.llm.language_codes import codewords, identify_languages, train_language_model
from panelcast.llm.mixing import mix_sources
from panelcast.llm.near_duplicates import near_duplicate_groups
from panelcast.llm.ngram_model import score_texts, train_ngram_model
from panelcast.llm.quality_trees import score_quality, train_quality_model
from panelcast.llm.version_sketch import ZONES, compare_versions, fingerprint_difference

DDL = "doc_id long, text string, lang string, source string, doc string, node long, size long"


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, odd and empty ones, one very long."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(400)]
    base = [sentence(rng, words, rng.randint(8, 90)) for _ in range(40)]
    near = [" ".join([*t.split()[:-1], "changed"]) for t in base[:15]]
    return [*base, *base[:5], *near, None, "", " \t\n", "one", "ONE", "one two", sentence(rng, words, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns that bear names the operators use within."""
    sources = ["b", "a", None, "c"]
    rows = [(i, t, "x", sources[i % 4], "other", 7, 9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DDL).repartition(3)


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 9), (20, 20)] + [(30 + i, 31 + i) for i in range(20)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {2: 1, 3: 1, 8: 7, 9: 7} | {31 + i: 30 for i in range(20)}


def test_near_duplicates_match_all_pairs(docs, texts):
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), root(i), root(i) == i) for i, s in enumerate(sets)}


def passages(text):
    """Every passage of a text and how often it occurs."""
    return Counter(p for start, size, pattern in ZONES for p in re.findall(pattern, text[start - 1 :][:size]))


def likeness(a, b):
    a, b = passages(a), passages(b)
    shared, either = (sum(min(len(p), 255) * n for p, n in c.items()) for c in (a & b, a | b))
    return shared / either if either else 1.0


def edited_version(text, other):
    third = len(text) // 3
    return text[: len(text) - third] + other[:third]


def test_versions_match_passages(docs, texts):
    found = {r.doc_id: r for r in compare_versions(docs).collect()}
    texts = [t or "" for t in texts]
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        edited = edited_version(text, texts[i - 1])
        assert found[i].near_edited == pytest.approx(likeness(text, edited))
        assert found[i].near_edited > 0 or len(text) < 12
        assert found[i].near_next == pytest.approx(likeness(text, texts[i - 1]))
        assert len(found[i].removed) == (passages(text) - passages(edited)).total()
        assert len(found[i].added) == (passages(edited) - passages(text)).total()
    prints = {}
    for i, text in enumerate(texts):
        assert prints.setdefault(text, found[i].fingerprint) == found[i].fingerprint
    assert len(set(prints.values())) == len(prints)


def test_stored_fingerprints_give_back_what_differs(docs):
    """Subtracting two returned fingerprints recovers the differing passages, unless there are too many."""
    versions = compare_versions(docs)
    found = versions.withColumn("d", fingerprint_difference(F.col("fingerprint"), F.col("edited_fingerprint"))).collect()
    for r in found:
        if r.d is not None:
            assert sorted(x.key for x in r.d if x.n == 1) == r.removed
            assert sorted(x.key for x in r.d if x.n == -1) == r.added
    settled = [r for r in found if r.d is not None]
    assert len(settled) >= len(found) - 1 and any(r.removed and r.added for r in settled)


def test_versions_count_repeated_passages(spark):
    """Made-up texts that repeat the same lines, up to a different number of times."""
    texts = ["The same line again.\n" * 10, "The same line again.\n" * 30, "One line.\nOther line.\n" * 25]
    found = {r.doc_id: r for r in compare_versions(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        assert found[i].near_edited == pytest.approx(likeness(text, edited_version(text, texts[i - 1])))
        assert found[i].near_next == pytest.approx(likeness(text, texts[i - 1]))


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice("aaaabcd") if i % 9 else None) for i in range(3000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    again = mix_sources(spark.createDataFrame(rows[::-1], "doc_id long, text string, source string"))
    assert sorted(mixed.collect(), key=str) == sorted(again.collect(), key=str)
    groups = mixed.groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")
    ).collect()
    assert sum(g.target for g in groups) == pytest.approx(1.5 * sum(g["size"] for g in groups))
    assert all(abs(g.taken - g.target) < 0.01 * g.target + 2 and g.target <= 2 * g["size"] + 1e-6 for g in groups)
    assert mixed.where("taken > 2 * size OR size * copies <> taken").isEmpty()


def test_mix_prefers_short_documents(spark):
    """Half of one source's words: odds differ by length, and the target still holds."""
    rows = [(i, "w " * (400 if i % 2 else 10), "a") for i in range(4000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.5).collect()
    assert sum(r.taken for r in mixed) == pytest.approx(mixed[0].target, rel=0.001)
    part = {size: sum(r.copies for r in mixed if r["size"] == size) / 2000 for size in (10, 400)}
    # The average word's shortness is (10 * 909 + 400 * 200) / 410 = 217.
    assert part[10] == pytest.approx(0.5 + 0.5 * (0.909 - 0.217), abs=0.04)
    assert part[400] == pytest.approx(0.5 + 0.5 * (0.2 - 0.217), abs=0.04)


def test_stages_treat_rows_with_repeated_or_missing_ids(spark):
    """Made-up texts, loaded twice, some without an id."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(400)]
    rows = [(i if i % 3 else None, sentence(rng, words, 30), "ab"[i % 2]) for i in range(60)]
    single = drop_near_copies(spark, spark.createDataFrame(rows * 2, "doc_id long, text string, source string"), "")
    assert sorted(r.text for r in single.collect()) == sorted(text for _, text, _ in rows)
    mixed = mix_to_target_weights(spark, single, "").collect()
    assert sum(r.copies for r in mixed) == pytest.approx(1.5 * len(rows), abs=2)
    assert any(r.doc_id is None for r in mixed)


def test_benchmark_items_inside_documents(spark, docs, texts):
    items = [(i, " ".join(t.split()[2:40])) for i, t in enumerate(texts[:12]) if t] + [(98, None), (99, ""), (100, "one")]
    found = {(r.doc_id, r.item_id): r.shared for r in find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    expected = {}
    for i, item in items:
        for k, text in enumerate(texts):
            shared = len(shingles(item) & shingles(text))
            if shared and shared >= 0.75 * len(shingles(item)):
                expected[k, i] = shared
    assert found == expected


def test_languages(spark):
    """Invented languages that differ in their letters; held-out texts are told apart."""
    rng = random.Random(2)
    letters = {"p": "abcde", "q": "defgh", "r": "ghéàb"}
    rows = [
        (i, " ".join("".join(rng.choices(letters[k], k=4)) for _ in range(12)), k)
        for i, k in enumerate(rng.choices("pqr", k=300))
    ]
    model = train_language_model(spark.createDataFrame([*rows[:200], (1, None, "p"), (2, "abc", None)], "doc_id long, text string, lang string"))
    odd = [(900, None, None), (901, "12 $$ --", None), (902, "", None)]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame([*rows[200:], *odd], "doc_id long, text string, lang string"), model).collect()}
    assert sum(found[i].lang_pred == k for i, _, k in rows[200:]) >= 98
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i, _, _ in odd)
    untrained = train_language_model(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify_languages(spark.createDataFrame(rows[:3], "doc_id long, text string, lang string"), untrained).collect()} == {"und"}
    assert all(len({tuple(c) for c in codewords(n)}) == n for n in (2, 5, 9, 40))


def test_quality(spark, docs):
    """Invented noise against plain text, scored on held-out rows."""
    rng = random.Random(3)
    good = [sentence(rng, ["tree", "river", "house", "walks", "slowly", "green"], 40) + "." for _ in range(200)]
    rows = [(i, t if i % 2 else t.replace(" ", "$$ ").upper()) for i, t in enumerate(good)]
    labelled = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(151, None), (9999, 1)], "doc_id long, quality int")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_quality(table, train_quality_model(table, labelled)).where("doc_id >= 150").collect()
    assert all(r.predicted == r.doc_id % 2 for r in found)
    nothing = train_quality_model(docs, labelled.limit(0))
    assert {r.score for r in score_quality(docs, nothing).collect()} == {0.5}


def test_ngram_model(spark, docs):
    lines = [(1, "a b a b c"), (2, "a c d"), (3, None), (4, "b b b a")]
    table = spark.createDataFrame(lines, "doc_id long, text string")
    model = train_ngram_model(table)
    assert (model.tokens, model.kinds) == (16, 5)
    found = {r.doc_id: r for r in score_texts(table, model).collect()}
    assert (found[3].n_tokens, found[3].n_known) == (1, 1)
    # All ways to continue after a start add up to one: each known word, an unknown one, the end.
    ones = spark.createDataFrame([(i, w) for i, w in enumerate(["a", "zz"])], "doc_id long, text string")
    assert all(r.score < 0 for r in score_texts(ones, model).collect())
    assert score_texts(docs, model).count() == docs.count()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DDL)
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (near_duplicate_groups(empty), compare_versions(empty), mix_sources(empty), find_benchmark_items(empty, items)):
        assert found.isEmpty()
    assert score_texts(empty, train_ngram_model(empty)).isEmpty()
