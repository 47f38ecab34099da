"""Clusters, hard negatives and quality rules against plain loops, on small rows made up for the tests."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from lineworks.llm import hard_negatives, quality_rules, queries, vector_clusters
from pyspark.sql import functions as F

VECTORS = "vec_id long, embedding array<float>, label int, cluster string, rank string"


@pytest.fixture(scope="module")
def vectors():
    """Vectors in three heaps, one of them with many copies, and rows that lack something."""
    rng = np.random.default_rng(4)
    heaps = rng.normal(0, 1, (3, 64))
    rows = [(i, (heaps[i % 3] + rng.normal(0, 0.3, 64)).astype(np.float32).tolist(), int(rng.integers(0, 4))) for i in range(600)]
    rows += [(600 + i, rows[5][1], 1 + i % 2) for i in range(150)]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [0.0] * 63, [math.nan] * 64, [0.0] * 63 + [math.inf]]
    return [(i, v, l, "x", "y") for i, v, l in rows] + [(900 + i, v, 1, "x", "y") for i, v in enumerate(odd)] + [(999, [0.5] * 64, None, "x", "y")]


def _complete(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def _integers(vector):
    return [math.floor(256 * x) for x in vector]


@pytest.mark.parametrize("block", [1024, 20])
def test_clusters_match_plain_k_means(monkeypatch, spark, vectors, block):
    monkeypatch.setattr(vector_clusters, "BLOCK", block)
    rows = {i: np.array(_integers(v)) for i, v, *_ in vectors if _complete(v) and len(v) == 64}
    first = sorted(rows, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:6]
    centroids = [rows[i] for i in first]
    nearest = lambda v: min((int(((v - c) ** 2).sum()), k) for k, c in enumerate(centroids))
    for _ in range(3):
        members = collections.defaultdict(list)
        for v in rows.values():
            members[nearest(v)[1]].append(v)
        centroids = [np.sum(members[k], axis=0) // len(members[k]) if members[k] else c for k, c in enumerate(centroids)]
    found = vector_clusters.cluster_vectors(spark.createDataFrame(vectors, VECTORS), k=6, rounds=3)
    assert {r.vec_id: (r.distance, r.cluster) for r in found.vectors.collect()} == {i: nearest(v) for i, v in rows.items()}
    got = {r.cluster: r for r in found.centroids.collect()}
    assert all(got[k].centroid == c.tolist() for k, c in enumerate(centroids))
    assert sum(r.inertia for r in got.values()) == sum(nearest(v)[0] for v in rows.values())


def test_fewer_vectors_than_clusters_and_none(spark, vectors):
    two = spark.createDataFrame(vectors[:2] * 2, VECTORS)
    found = vector_clusters.cluster_vectors(two, k=9, rounds=2)
    assert found.vectors.count() == 4 and {r.distance for r in found.vectors.collect()} == {0}
    none = vector_clusters.cluster_vectors(two.limit(0), k=9, rounds=2)
    assert none.vectors.count() == none.centroids.count() == 0


def test_hilbert_curve_goes_from_cell_to_neighbouring_cell():
    for dimensions, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        keys = vector_clusters.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_boxes_keep_every_centroid_that_is_nearest_to_a_point():
    rng = np.random.default_rng(1)
    for _ in range(50):
        centroids, rows = rng.integers(-50, 50, (20, 3)), rng.integers(-9, 9, (200, 3)) + rng.integers(-40, 40, 3)
        some = vector_clusters.candidates(rows.min(0), rows.max(0), centroids)
        nearest = ((rows[:, None] - centroids) ** 2).sum(2).argmin(1)
        assert set(nearest) <= set(some) and len(some) < 20


def test_products_from_remainders_are_exact():
    rng = np.random.default_rng(2)
    for width, size in ((1, 9), (64, 200), (768, 2000), (64, 1 << 20)):
        a, b = rng.integers(-size, size, (30, width)), rng.integers(-size, size, (20, width))
        a[0], b[0] = size, -size
        primes = hard_negatives.moduli(width, width * size * size)
        got = hard_negatives.products(*[hard_negatives.remainders(m, primes) for m in (a, b)], primes)
        assert (got == a @ b.T).all()


@pytest.mark.parametrize("page", [8192, 3])
def test_hard_negatives_match_all_pairs(monkeypatch, spark, vectors, page):
    monkeypatch.setattr(hard_negatives, "PAGE", page)
    rows = {i: (l, _integers(v) + [0] * (65 - len(v))) for i, v, l, *_ in vectors if _complete(v) and l is not None}
    expected = {}
    for a in rows:
        if a % 50 == 0:
            score = {i: int(np.dot(rows[a][1], v)) for i, (_, v) in rows.items()}
            order = sorted(rows, key=lambda i: (-score[i], i))
            for p in [i for i in order if rows[i][0] == rows[a][0] and i != a][:4]:
                hard = [i for i in order if rows[i][0] != rows[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:7]
                expected |= {(a, p, rank + 1): (n, score[p], score[n]) for rank, n in enumerate(hard)}
    df = spark.createDataFrame(vectors, VECTORS)
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 50 == 0, positives=4, negatives=7).collect()
    assert {(r.anchor_id, r.positive_id, r.rank): (r.negative_id, r.positive_score, r.negative_score) for r in got} == expected
    assert len(got) == len(expected) > 50
    assert hard_negatives.hard_negatives(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    assert hard_negatives.hard_negatives(df, F.col("vec_id") < 0).count() == 0


def test_measures_match_plain_counts(spark):
    rng = random.Random(8)
    vocabulary = "the of an élan $9 <b> #a Straße x".split()
    made = [rng.choice([" ", "\n", " \t", "\x0b", " "]).join(rng.choices(vocabulary[: rng.randint(1, 9)], k=rng.randint(1, 60))) for _ in range(200)]
    passage = " ".join(f"p{i}" for i in range(9))
    made += [None, "", " \n ", "one", f"{passage} x {passage}", f"{passage}\n{passage}\n\n{passage} ", " ".join(f"w{i}" for i in range(50_000))]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(made)], "doc_id long, text string, n_words string")
    got = {r.document.doc_id: r for r in quality_rules.judge(df).collect()}
    for i, text in enumerate(made):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[a : a + 8]) for a in range(len(words) - 7)]
        times = collections.Counter(windows)
        repeated = {a + k for a, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert quality_rules.judge(df.limit(0)).count() == 0


def test_rules_keep_running_text_and_drop_tables_markup_and_lists(spark):
    prose = "It was a dark night and the rain fell on the roofs of the town, except when it was checked by a gust of wind that swept up the streets."
    texts = [prose, " | ".join(f"cell{i}" for i in range(40)), " ".join(f"word{i}$$$" for i in range(40)), "too short", prose + " spam" * 40, None]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    failed = {r.document.doc_id: r.failed for r in quality_rules.judge(df).collect()}
    assert failed == {
        0: [], 1: ["symbols per word", "stop words"], 2: ["symbols per word", "stop words"],
        3: ["words", "stop words"], 4: ["repeated words"], 5: ["words", "characters per word", "stop words"],
    }
    kept = quality_rules.drop_low_quality(df)
    assert kept.columns == df.columns and [r.doc_id for r in kept.collect()] == [0]


def test_column_types_of_the_vector_and_rule_jobs(spark, vectors, out_dir):
    spark.createDataFrame(vectors, VECTORS).write.parquet(f"{out_dir}/embeddings.parquet")
    spark.createDataFrame([(1, "a text", "en", "s")], "doc_id long, text string, lang string, source string").write.parquet(f"{out_dir}/documents.parquet")
    assert dict(queries.vector_groups(spark, out_dir).dtypes) == {
        "vec_id": "bigint", "cluster": "int", "distance": "bigint", "cluster_inertia": "bigint", "inertia": "bigint", "centroid_sha256": "string"
    }
    assert dict(queries.balanced_shards(spark, out_dir).dtypes)["slot"] == "bigint"
    types = dict(queries.rule_verdicts(spark, out_dir).dtypes)
    assert {types[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")} == {"bigint"}
