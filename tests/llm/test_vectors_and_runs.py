"""Vector clusters, periodic runs and toxicity scores on small invented rows."""

import hashlib
import random

import numpy as np
import pytest

from panelcast.llm.periodic_runs import find_periodic_runs, find_runs, run_digests
from panelcast.llm.toxicity import score_toxicity, train_toxicity_model
from panelcast.llm.vector_clusters import cluster_vectors


def exhaustive_clusters(ids, points, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centroids = points[order[:clusters]].copy()
    for turn in range(rounds + 1):
        distance = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        for k in set(nearest.tolist()) if turn < rounds else ():
            centroids[k] = points[nearest == k].sum(axis=0) // (nearest == k).sum()
    return nearest, distance.min(axis=1), centroids


@pytest.mark.parametrize("spread", [0.03, 0.4])
def test_clusters_match_exhaustive_search(spark, spread):
    """A small spread puts many vectors on the same grid points, so distances tie."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, spread, (300, 8))
    vectors[0, 0] = 1e6  # far out, so that one cell spans most of the range
    rows = [(i, [float(x) for x in v], 1, 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 0, 0), (901, [1.0] * 7, 0, 0), (902, [float("nan")] * 8, 0, 0),
           (903, [float("inf")] + [0.0] * 7, 0, 0), (904, [None] + [0.0] * 7, 0, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int, point int")
    found = {r.vec_id: r for r in cluster_vectors(table.repartition(5), 6, 3, 8).collect()}
    nearest, distance, centroids = exhaustive_clusters(range(300), np.floor(vectors * 64).astype(np.int64), 6, 3)
    assert sorted(found) == list(range(300))
    for i, r in found.items():
        assert (r.cluster, r.distance) == (nearest[i], distance[i])
        assert r.cluster_inertia == distance[nearest == nearest[i]].sum() and r.inertia == distance.sum()
        text = ",".join(map(str, centroids[nearest[i]]))
        assert r.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_clusters_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert sorted(r.distance for r in cluster_vectors(table, 4, 2, 2).collect()) == [0, 0, 0]
    empty = cluster_vectors(table.limit(0), 4, 2, 2)
    assert empty.count() == 0 and empty.columns == cluster_vectors(table, 4, 2, 2).columns


def runs_by_hand(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            shorter = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if at > start and length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_text(rng):
    few = "ab"[: rng.randint(1, 2)] + "c" * rng.randint(0, 1)
    loop = rng.choices("abc", k=rng.randint(1, 6)) * rng.randint(2, 7)
    return rng.choices(few, k=rng.randint(0, 12)) + loop[: rng.randint(1, 40)] + rng.choices(few, k=rng.randint(0, 6))


def test_runs_match_every_start_and_period():
    rng = random.Random(1)
    for _ in range(400):
        texts = [looping_text(rng) for _ in range(rng.randint(1, 4))]
        bounds = np.r_[0, np.cumsum([len(t) for t in texts])]
        codes = np.array([ord(w) for t in texts for w in t]) - ord("a")
        wanted = [(s + bounds[i], n, p) for i, t in enumerate(texts) for s, n, p in runs_by_hand(t)]
        assert [tuple(r) for r in find_runs(codes, bounds).tolist()] == wanted


def test_texts_collapse_to_one_turn_of_each_run(spark):
    rng = random.Random(7)
    texts = [None, "", " \n", "a", "A a A a A a A a A a", "x " * 5, " ".join(str(i % 9) for i in range(60_000))]
    texts += [" \t".join(looping_text(rng)) for _ in range(60)]
    rows = [(i, t, "x", 3) for i, t in enumerate([*texts, texts[4]])]
    found = find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(3))
    digests = {r.doc_id: r for r in run_digests(found).collect()}
    found = {r.doc_id: r for r in found.collect()}
    assert len(found) == len(rows) and found[len(texts)].runs == found[4].runs
    for i, text, *_ in rows:
        words = (text or "").split()
        runs = [(0, 60_000, 9)] if len(words) == 60_000 else runs_by_hand(words)
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert [tuple(r) for r in found[i].runs] == runs and found[i].collapsed == collapsed
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(digests[i]) == (
            i, len(runs), start, length, period, 1000 * length // period if runs else None,
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(collapsed.encode()).hexdigest(),
        )


def test_no_runs_in_an_empty_table(spark):
    assert run_digests(find_periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_toxicity_of_unseen_word_forms(spark):
    """All words are made up; those that begin with "grobz" stand for insults."""
    rng = random.Random(2)
    plain = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(500)]
    endings = ["a", "en", "ulo", "ist", "or", "ama", "tel", "osi", "un", "eri"]

    def text(toxic, endings, n):
        words = rng.choices(plain, k=n)
        for at in rng.sample(range(n), 2 if toxic else 0):
            words[at] = "Grobz" + rng.choice(endings)
        return " ".join(words)

    rows = [(i, text(i % 4 == 0, endings[:7], rng.randint(10, 120))) for i in range(2400)]
    new = [(5000 + i, text(i % 2 == 0, endings[7:], 60)) for i in range(40)]
    odd = [(7000, None), (7001, ""), (7002, "\n \t"), (7003, " ".join([plain[0]] * 50_000)), (7004, text(False, endings, 30_000)), (None, "a")]
    docs = spark.createDataFrame([(*r, 5.0, "x") for r in rows + new + odd], "doc_id long, text string, score double, label string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(None, 1), (9000, 1), (5, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, train_toxicity_model(docs, labels)).collect()}
    assert len(found) == len(rows + new + odd) and all(0 <= r.score <= 1 for r in found.values())
    caught = {i for i in range(40) if found[5000 + i].predicted}
    assert len(caught) >= 18 and not any(i % 2 for i in caught)
    assert not any(found[i].predicted for i in range(7000, 7005))
    untaught = train_toxicity_model(docs, labels.limit(0))
    assert {r.score for r in score_toxicity(docs, untaught).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), untaught).count() == 0
