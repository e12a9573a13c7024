"""Drawing documents like a target and grouping vectors, each against a plain count of
small made-up rows and of the test tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.conftest import data_root
from thermolex.llm import clusters, queries, resampling
from thermolex.session import fresh_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def features(text: str | None, longest: int) -> list[int]:
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) for run in runs]


def plain_draw(docs, target, longest=1, buckets=10_000, percent=10, least=20, seed=2024) -> dict:
    """Rank, score, weight and number of features of each document, one by one."""
    own = {i: [f % buckets for f in features(text, longest)] for i, text in docs}
    s = Counter(b for found in own.values() for b in found)
    t = Counter(f % buckets for text in target for f in features(text, longest))
    n, m = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * n / ((s[b] + 1) * m))) for b in s}
    out = {}
    for i, found in own.items():
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long_enough = [i for i, text in docs if len(features(text, 1)) >= least]
    drawn = sorted(long_enough, key=lambda i: (-out[i][2], i))[: len(long_enough) * percent // 100]
    for rank, i in enumerate(drawn, 1):
        out[i][3] = rank
    return {i: tuple(row) for i, row in out.items()}


def test_checksums_of_overlapping_and_long_spans_equal_zlib():
    rng = np.random.default_rng(5)
    data = rng.integers(0, 256, 20_000).astype(np.uint8)
    begins = np.concatenate((rng.integers(0, 19_000, 300), [0, 3, 7]))
    ends = np.concatenate((begins[:300] + rng.integers(1, 200, 300), [20_000, 3 + resampling.BLOCK, 8 + resampling.BLOCK]))
    got = resampling.span_checksums(data, begins, ends)
    assert got.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(begins, ends)]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_of_odd_texts_equals_a_plain_count(spark, longest):
    rng = random.Random(3)
    words = ["Lake", "river", "é漢字", "x" * 150, "one-two", "K3", "sea,", "\t\n", "BAY"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, docs[0][1]), (203, "y" * 90_000), (204, " ".join(words * 2_000))]
    target = [(0, "lake river BAY"), (1, None), (2, "river lake " * 30)]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, weight string, rank int")
    got = resampling.resample(rows, spark.createDataFrame(target, "item_id long, text string"), fresh_dir(spark, "t"), longest=longest)
    want = plain_draw(docs, [t for _, t in target], longest)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()} == want
    assert sum(row[3] is not None for row in want.values()) > 5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_draw_from_the_tables_equals_a_plain_count(spark, scale):
    folder = f"{data_root()}/{scale}"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    got = queries.documents_like_benchmark(spark, folder).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == plain_draw(docs, target)


def plain_clusters(vectors, k=40, rounds=5, seed=2, dimensions=64) -> dict:
    """Cluster, squared distance and final centroid of each vector, by comparing it with
    every centroid in whole numbers."""
    whole = lambda v: v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    kept = {i: np.array([math.floor(256 * x) for x in v], object) for i, v in vectors if whole(v)}
    start = sorted(kept, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centroids = [kept[i] for i in start]

    def assign():
        return {i: min((((v - c) ** 2).sum(), n) for n, c in enumerate(centroids)) for i, v in kept.items()}

    for _ in range(rounds):
        own = assign()
        for n in range(len(centroids)):
            members = [kept[i] for i in own if own[i][1] == n]
            if members:
                centroids[n] = sum(members) // len(members)
    return {i: (n, away, centroids[n].tolist()) for i, (away, n) in assign().items()}


def vector_rows(count: int) -> list:
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 64))
    rows = [(i, (centres[i % 12] + 0.4 * rng.normal(size=64)).astype(np.float32).tolist()) for i in range(count)]
    same = rows[0][1]
    odd = [None, [], [1.0] * 63, [*same[:63], None], [*same[:63], float("nan")], [*same[:63], float("-inf")], [0.0] * 64]
    return rows + [(10_000 + i, same) for i in range(30)] + [(20_000 + i, v) for i, v in enumerate(odd)]


@pytest.mark.parametrize("count", [600, 5])
def test_clusters_equal_a_comparison_with_every_centroid(spark, count):
    rows = vector_rows(count)
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<float>, cluster int, point int")
    found = clusters.cluster(table.repartition(3), fresh_dir(spark, "t"))
    centroids = {r.cluster: list(r.centroid) for r in found.centroids.collect()}
    got = {r.vec_id: (r.cluster, r.distance, centroids[r.cluster]) for r in found.members.collect()}
    assert got == plain_clusters(rows)


def test_clusters_of_the_tables_add_up(spark):
    folder = f"{data_root()}/sf0.01"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    want = plain_clusters(rows)
    inertia = Counter()
    for n, away, _ in want.values():
        inertia[n] += away
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    got = {r.vec_id: tuple(r)[1:] for r in queries.embedding_clusters(spark, folder).collect()}
    assert got == {i: (n, away, inertia[n], sum(inertia.values()), digest(c)) for i, (n, away, c) in want.items()}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(docs, docs, fresh_dir(spark, "t")).count() == 0
    found = clusters.cluster(spark.createDataFrame([], "vec_id long, embedding array<float>"), fresh_dir(spark, "t"))
    assert found.members.count() == 0 and found.centroids.count() == 0
