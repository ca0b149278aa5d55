"""Lexical search, clustering and equal texts against step-by-step versions on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import clustering, exact_dedup, lexical_search, queries

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranking(docs, items, most):
    """Scores of all documents for all items, one by one."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n_docs, total = len(counted), sum(n for _, _, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    found = {}
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for i, c, n in counted:
            m = 50 + (50 * n * n_docs) // total
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                    for t in asked if t in c)
            if s > 0:
                scores.append((-s, i is None, i))
        for rank, (s, _, i) in enumerate(sorted(scores)[:most], 1):
            found[item, rank] = i, -s
    return found


@pytest.mark.parametrize("seed, most", [(1, 5), (2, 12)])
def test_best_documents(spark, monkeypatch, seed, most):
    monkeypatch.setattr(lexical_search, "ITEMS", 4)
    rng = random.Random(seed)
    word = lambda: "w" + str(int(rng.paretovariate(0.5)) % 300)
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(word() for _ in range(rng.randint(1, 200)))) for i in range(700)]
    docs += [(800 + i, docs[i % 3][1]) for i in range(40)]  # more equal scores than places
    docs += [(900, None), (901, ""), (902, " ?! "), (None, docs[5][1]), (903, "É" * 9 + " WÜRZE x-y"), (5, docs[5][1]), (904, "w1 " * 30_000)]
    items = [(i, " ".join(word() for _ in range(rng.randint(1, 12)))) for i in range(12)]
    items += [(12, None), (13, "würzE É nowhere"), (3, "w7 w7"), (None, "W1 w2")]
    index = lexical_search.indexed(spark.createDataFrame([(*d, 3) for d in docs], "doc_id long, text string, score int").repartition(3))
    got = lexical_search.ranked(index, spark.createDataFrame([(*i, 3) for i in items], "item_id long, text string, df int"), most)
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got.collect()} == ranking(docs, items, most)


def test_search_splits_long_texts_and_shards(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PIECE", 10)
    shard = lexical_search.Shard()
    shard.add(1, b"alpha beta, alpha gamma-delta alpha")
    assert dict(zip(shard.terms, shard.counts[0].tolist(), strict=True)) == {b"alpha": 3, b"beta": 1, b"gamma": 1, b"delta": 1}


def test_search_in_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.ranked(lexical_search.indexed(none), items).collect() == []
    assert lexical_search.ranked(lexical_search.indexed(docs), items.limit(0)).collect() == []


def test_only_lists_that_matter_are_decompressed():
    """A frequent term is looked up only where rare ones already found candidates."""
    shard = lexical_search.Shard()
    for i in range(9000):
        shard.add(i, b"common " * (1 + i % 3) + (b"rare " * 5 if i % 40 == 7 else b"other " * 5))
    rows = {r["term"]: r for batch in shard.rows(0) for r in batch.to_pylist()}
    told = [rows["common"] | {"weight": 1}, rows["rare"] | {"weight": 6000}, rows[""]]
    lists = lexical_search.Lists(lexical_search.pa.Table.from_pylist(told), 9000, 9000 * 3)
    docs, scores = lists.best(np.array([0, 1]), 10)
    assert len(docs) >= 10 and scores.min() > 0
    first_stride = -(-lexical_search.STRIDE // lexical_search.BLOCK) + 1
    read = sum(stop - start for k, start, stop in lists.known if k == 0)
    assert read < len(lists.ends[0]) - first_stride


def test_packed_numbers_return():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**21 - 1, 2**21, 2**28, 2**31 - 1, 0])
    data, at = lexical_search.packed(values)
    assert lexical_search.unpacked(data).tolist() == values.tolist() and at[-1] == len(data)


def nearest(vectors, clusters, rounds):
    """Clusters by comparing every vector with every centroid in each round, in whole numbers."""
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors
              if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    named = [p for p in points if p[0] is not None]
    centroids = [v for _, v in sorted(named, key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))[:clusters]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    assign = lambda: [min((far(v, c), k) for k, c in enumerate(centroids)) for _, v in points]
    for _ in range(rounds):
        found = [k for _, k in assign()]
        for k in range(len(centroids)):
            members = [v for (_, v), m in zip(points, found, strict=True) if m == k]
            if members:
                centroids[k] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    return Counter((i, k, d) for (i, _), (d, k) in zip(points, assign(), strict=True)), centroids


@pytest.mark.parametrize("seed, rounds", [(1, 3), (2, 8)])
def test_clusters(spark, seed, rounds):
    rng = random.Random(seed)
    middles = [[rng.uniform(-3, 3) for _ in range(4)] for _ in range(5)]
    vectors = [(i, [rng.gauss(m, 0.6) for m in rng.choice(middles)]) for i in range(600)]
    vectors += [(700, None), (701, [1.0]), (702, [1.0, None, 1.0, 1.0]), (703, [math.nan] * 4), (704, [math.inf] * 4), (None, [1.0] * 4),
                vectors[0], (0, [2.0] * 4), (705, [])]
    got, centroids = clustering.clustered(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), 4, 64, 6, rounds)
    expected, middles = nearest(vectors, 6, rounds)
    assert Counter((r.vec_id, r.cluster, r.distance) for r in got.collect()) == expected
    assert centroids.tolist() == middles


def test_few_vectors_make_few_clusters(spark):
    schema = "vec_id long, embedding array<float>"
    assert clustering.clustered(spark.createDataFrame([], schema))[0].collect() == []
    one, centroids = clustering.clustered(spark.createDataFrame([(1, [0.5] * 64)], schema))
    assert [tuple(r) for r in one.collect()] == [(1, 0, 0)] and centroids.tolist() == [[32] * 64]


def test_lower_bounds_fall_by_less_than_the_drift_and_still_hold():
    rng = np.random.default_rng(5)
    old, radius = rng.normal(0, 9, (6, 3)), rng.uniform(0.5, 3, 6)
    new = old + rng.normal(0, 1, (6, 3))
    found, drift = clustering.loosening(old, new, radius), np.linalg.norm(new - old, axis=1)
    for i in range(6):
        others = np.arange(6) != i
        ball = rng.normal(size=(5000, 3))
        ball = old[i] + radius[i] * ball / np.linalg.norm(ball, axis=1)[:, None]
        closer = np.linalg.norm(ball[:, None] - old[others], axis=2) - np.linalg.norm(ball[:, None] - new[others], axis=2)
        assert closer.max() <= found[i] + 1e-9 and found[i] <= drift[others].max()
    assert (found < drift.max()).any()


def grouped(rows):
    """Which row of each group of equal texts stays, by comparing whole texts."""
    plain = lambda t: re.sub("[\x20\x09-\x0d]", "", t or "")
    groups = {}
    for i, t in rows:
        groups.setdefault(plain(t), []).append((-len(t or ""), i is None, i))
    return Counter((i, min(g)[2], len(g), hashlib.sha256(p.encode()).hexdigest()) for p, g in groups.items() for _, _, i in g), len(groups)


@pytest.mark.parametrize("weak", [False, True])
def test_equal_texts(spark, weak):
    rng = random.Random(4)
    sentence = lambda: " ".join("".join(rng.choice("abcé") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(3, 60))) + rng.choice(".!。")
    texts = [" ".join(sentence() for _ in range(rng.randint(1, 40))) for _ in range(50)]
    texts += [t.replace(" ", "\n\t") for t in texts[:20]] + [t[:-1] + "?" for t in texts[:20]] + ["x" * 30_000, "x" * 29_999, None, "", " \x0b ", "\xa0"]
    rows = [*enumerate(texts), (None, texts[0]), (3, texts[3]), (3, texts[3]), (None, None)] + [(1000 + i, "hot text") for i in range(90)]
    # the weak names differ in the first character only until the second seed
    weakly = lambda chunk, seed: F.struct(F.left(chunk, F.lit(1)) if seed == 0 else F.sha2(chunk, 256))
    docs = spark.createDataFrame([(*r, 1, True) for r in rows], "doc_id long, text string, row int, kept boolean")
    got = exact_dedup.copies(docs, *[weakly] * weak).collect()
    expected, groups = grouped(rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == groups and all(r.doc_id == r.keep_id for r in got if r.kept)
    assert exact_dedup.copies(docs.limit(0)).collect() == []


def test_digests_of_whole_tables(spark, small):
    clusters = queries.vector_clusters(spark, small)
    assert clusters.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    rows = clusters.collect()
    assert rows and {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    docs = queries.table(spark, small, "documents")
    assert queries.equal_texts(spark, small).count() == docs.count()
    texts, items = ([tuple(r) for r in queries.table(spark, small, t).select(i, "text").collect()]
                    for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in queries.benchmark_neighbours(spark, small).collect()}
    assert got == ranking(texts, items, 50)
