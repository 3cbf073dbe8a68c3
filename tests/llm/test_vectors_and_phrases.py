import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from supplymart.llm import centroid_clusters as clusters
from supplymart.llm import collocations as phrases
from supplymart.llm import vector_search as search
from supplymart.llm.vectors import is_complete, whole_vector


def brute_matches(rows, asked, k):
    """The k best of ``rows`` (id, vector) for each of ``asked``."""
    found = []
    for query, vector in asked:
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, other in rows if i != query)
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_best_matches_with_copies_ties_and_uneven_vectors(spark, monkeypatch):
    monkeypatch.setattr(search, "PIVOTS", 5)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 20)
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-9, 9, 6).tolist()) for i in range(300)]
    rows += [(i, [3, 3, 3, 0, 0, 0]) for i in range(300, 450)]  # one vector many times
    rows += [(500, []), (501, [7]), (502, [0] * 6), (503, [5_000_000] * 6), (504, [-40, 2, 1, 9, 9, 9, 9, 9])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "id long, vector array<int>, score string").repartition(5)
    asked = [r for r in rows if r[0] % 7 == 0 or r[0] > 449]
    queries = spark.createDataFrame(asked, "id long, vector array<int>")
    found = search.best_matches(frame, queries, k=4).collect()
    assert sorted(map(tuple, found)) == brute_matches(rows, asked, 4)
    few = frame.where("id in (1, 2, 3)")
    assert search.best_matches(few, few, k=4).count() == 6
    assert search.best_matches(frame.limit(0), queries, k=4).count() == 0
    assert search.best_matches(frame, queries.limit(0), k=4).count() == 0


def test_near_annuli_alone_are_scored(spark, monkeypatch):
    """Far-off groups are left out by their distance: only a part of all products is computed."""
    rng = np.random.default_rng(2)
    centres = rng.integers(-900, 900, (30, 8))
    vectors = np.concatenate([c + rng.integers(-3, 3, (100, 8)) for c in centres])
    norms = np.square(vectors).sum(axis=1)
    keyed = search.distances(vectors, centres)
    gap = np.abs(keyed[:, keyed.argmin(axis=1)] - keyed.min(axis=1))
    highest = (norms[:, None] + norms - np.square(gap)) / 2
    scores = search.products(vectors, vectors)
    assert (highest + 1e-3 >= scores).all()
    assert (highest >= np.sort(scores, axis=1)[:, -20:-19]).mean() < 0.5


def test_incomplete_vectors_take_no_part(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (6, [])]
    frame = spark.createDataFrame(rows, "id long, v array<float>").where(is_complete("v"))
    assert {r.id: r.w for r in frame.select("id", whole_vector("v", 64).alias("w")).collect()} == {1: [32, -1], 6: []}
    large = spark.createDataFrame([(1, [1e30])], "id long, v array<float>")
    with pytest.raises(Exception, match="component"):
        large.select(whole_vector("v", 64)).collect()


def brute_clusters(rows, centroids, rounds):
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in rows:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[i]) for x in zip(*members[i])] if i in members else c for i, c in enumerate(centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in rows), centroids


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(clusters, "CHUNK_ROWS", 50)
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-20, 20, 5).tolist()) for i in range(200)] + [(i, [1, 2, 3, 4, 5]) for i in range(200, 300)]
    rows += [(300, [90_000_000] * 5), (300, [90_000_000] * 5)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "id long, vector array<int>, cluster int").repartition(3)
    first = clusters.first_centroids(frame, 7, seed=2)
    by_digest = sorted(rows, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    assert first.tolist() == [v for _, v in by_digest[:7]]
    start = np.concatenate((first, first[:1], [[10**8] * 5]))  # a centroid twice: the second one stays empty
    found, centroids = clusters.cluster_vectors(frame, start, rounds=3)
    expected, final = brute_clusters(rows, start.tolist(), 3)
    assert sorted(map(tuple, found.collect())) == expected and centroids.tolist() == final
    whole = clusters.with_inertia(spark, found, centroids).collect()
    assert {r.inertia for r in whole} == {sum(d for *_, d in expected)}
    assert {(r.cluster, r.cluster_inertia) for r in whole} == {(c, sum(d for _, o, d in expected if o == c)) for _, c, _ in expected}
    none = frame.limit(0)
    assert clusters.with_inertia(spark, *clusters.cluster_vectors(none, clusters.first_centroids(none, 7, seed=2))).count() == 0


def brute_phrases(docs, least, best):
    counts, totals = {}, Counter()
    for text, lang in docs:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        table = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            table.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    rows = []
    for lang, table in counts.items():
        found = {p: a for p, a in table.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in found.items():
            holds = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and holds(q) and 100 * b >= 50 * a for q, b in found.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (table[p[:k]] * table[p[k:]]), k, table[p[:k]], table[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:best], 1):
            rows.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(rows)


def odd_texts():
    rng = np.random.default_rng(4)
    words = np.array(["the", "The", "of", "house", "É", "é", "a.b", "x y", "new", "york", "\t", "end.", "\n", "so,", "(", "\x0b"])
    chance = np.arange(len(words), 0, -1) ** 1.5
    make = lambda n: " ".join(rng.choice(words, n, p=chance / chance.sum()))
    docs = [(make(rng.integers(0, 90)), ["en", "fr", None][i % 3]) for i in range(150)]
    return docs + [(None, "en"), ("", "en"), ("same words here again " * 300, "en"), ("...", "zz"), ("new york " * 20, None)]


@pytest.mark.parametrize("entries", [None, 40])
def test_phrases_match_brute_force(spark, monkeypatch, entries):
    if entries:  # small tables: bursting, spilling, many partitions and merges in portions
        for name, value in (("BURST_ENTRIES", entries), ("MAX_ENTRIES", 6 * entries), ("SLICE_BYTES", 300),
                            ("WORDS_PER_PARTITION", 700), ("RUN_ENTRIES", 9), ("MERGED_AT_ONCE", 30)):
            monkeypatch.setattr(phrases, name, value)
    docs = odd_texts()
    frame = spark.createDataFrame([(i, *d, "q") for i, d in enumerate(docs)], "doc_id long, text string, lang string, n string").repartition(3)
    found = sorted(map(tuple, phrases.collocations(frame, least=3, best=40).collect()))
    assert found == brute_phrases(docs, 3, 40)
    assert phrases.collocations(frame.limit(0)).count() == 0


def test_counts_in_small_tries():
    texts = [t.encode() for t, _ in odd_texts() if t]
    counted = Counter()
    node = phrases.Node(2 * phrases.ID_BITS)
    rng = np.random.default_rng(5)
    for _ in range(30):
        keys, n = np.unique(rng.integers(0, 50, 400) << 42 | rng.integers(0, 9, 400) << 21 | rng.integers(0, 9, 400), return_counts=True)
        counted.update(dict(zip(keys.tolist(), n.tolist())))
        node.add(keys, n)
        node.burst()
    assert {k: v for keys, n in node.containers() for k, v in zip(keys.tolist(), n.tolist())} == counted
    assert b".".join(phrases.slices(texts)).count(b"york") == sum(t.count(b"york") for t in texts)
