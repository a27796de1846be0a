"""Hard negatives and near-duplicate vectors against all pairs, and on small made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsift.llm import hard_negatives, near_vectors

ROWS = "vec_id long, embedding array<float>, label int"


def usable(rows):
    return [(i, np.array(x, np.float64), label) for i, x, label in rows
            if i is not None and label is not None and x is not None and all(v is not None and math.isfinite(v) for v in x)]


def all_hard_negatives(rows, every=100, k=5):
    rows = [(i, np.floor(256 * x).astype(np.int64), label) for i, x, label in usable(rows)]
    out = set()
    for anchor, x, label in rows:
        if anchor % every == 0:
            scored = sorted((-int(x @ y), i, other == label) for i, y, other in rows if i != anchor)
            for score, positive, _ in [r for r in scored if r[2]][:k]:
                negatives = [r for r in scored if not r[2] and -80 * score <= -100 * r[0] <= -100 * score][:k]
                out |= {(anchor, positive, n, r[1], -score, -r[0]) for n, r in enumerate(negatives, 1)}
    return out


def all_near_vectors(rows, least=0.98):
    """Links by brute force: vec_id to n_links, component_id, kept."""
    good = [(i, x / np.abs(x).max(), label) for i, x, label in usable(rows) if x.any()]
    root, links = {i: i for i, *_ in rows}, dict.fromkeys((i for i, *_ in rows), 0)

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for n, (i, x, label) in enumerate(good):
        for j, y, other in good[:n]:
            if label == other and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                links[i], links[j] = links[i] + 1, links[j] + 1
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (links[i], find(i), find(i) == i) for i in root}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table(spark, data_dir, request):
    folder = str(data_dir / request.param)
    return folder, [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]


def test_hard_negatives_of_a_table(spark, table):
    folder, rows = table
    relabelled = [(i, x, label if label is None or i % 7 else (label + 1) % 10) for i, x, label in rows]
    found = [tuple(r) for r in hard_negatives.hard_negatives_report(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == all_hard_negatives(relabelled)


def test_hard_negatives_over_many_blocks(spark, monkeypatch):
    # Made-up vectors with many ties, a label of a third of all rows, and large components.
    random = np.random.default_rng(3)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    for scale in (0.01, 60_000.0):
        rows = [(i, (random.integers(-3, 4, 20) * scale).tolist(), int(random.choice([1, 1, 2, 3]))) for i in range(600)]
        rows += [(600, None, 1), (700, [1.0, None], 1), (800, [float("nan")] * 20, 2), (900, [1.0] * 20, None)]
        found = hard_negatives.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 20 == 0).collect()
        stored = [(i, None if x is None else [None if v is None else float(np.float32(v)) for v in x], label) for i, x, label in rows]
        assert set(map(tuple, found)) == all_hard_negatives(stored, every=20)


def test_hard_negatives_of_nothing(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], ROWS), F.lit(True)).collect() == []


def test_near_vectors_of_a_table(spark, table):
    folder, rows = table
    found = near_vectors.near_vectors_report(spark, folder).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == all_near_vectors(rows)


def near_copies(random, n, size, groups, angle):
    """Made-up vectors: groups of copies, each turned away from the first by up to an angle."""
    centres = random.standard_normal((groups, size))
    own = centres[random.integers(0, groups, n)]
    aside = random.standard_normal((n, size))
    aside -= own * ((aside * own).sum(1) / (own * own).sum(1))[:, None]
    aside *= np.linalg.norm(own, axis=1, keepdims=True) / np.linalg.norm(aside, axis=1, keepdims=True)
    return own + np.tan(random.uniform(0, angle, n))[:, None] * aside


@pytest.mark.parametrize("size", [16, 64])
def test_recall_of_near_vectors(spark, size):
    random = np.random.default_rng(size)
    x = np.concatenate([near_copies(random, 700, size, 250, 0.2), near_copies(random, 300, size, 1, 0.1)])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x.astype(np.float32))]
    expected = all_near_vectors(rows)
    for tile in (near_vectors.TILE, 40):  # the large group in one piece, and in many
        found = {r[0]: tuple(r)[1:] for r in near_vectors.link_near_vectors(spark.createDataFrame(rows, ROWS), tile=tile).collect()}
        assert all(found[i][0] <= expected[i][0] for i in found)
        assert sum(r[0] for r in found.values()) >= 0.97 * sum(r[0] for r in expected.values())


def test_odd_near_vectors(spark):
    # Made-up rows: copies, scaled copies, other labels and lengths, and vectors that can't be compared.
    rows = [(5, [1.0, 0.0], 1), (3, [1.0, 0.0], 1), (4, [2.0, 0.0], 1), (6, [1.0, 0.0], 2), (7, [1.0, 0.0, 0.0], 1), (8, [0.0, 0.0], 1),
            (9, [], 1), (10, None, 1), (11, [1.0, None], 1), (12, [float("inf"), 0.0], 1), (13, [1.0, 0.0], None), (14, [3e38, 0.0], 1)]
    found = near_vectors.link_near_vectors(spark.createDataFrame(rows, ROWS).withColumn("n", F.lit("other"))).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {
        3: (3, 3, True), 4: (3, 3, False), 5: (3, 3, False), 14: (3, 3, False), **{i: (0, i, True) for i in (6, 7, 8, 9, 10, 11, 12, 13)}}
    assert near_vectors.link_near_vectors(spark.createDataFrame([], ROWS)).collect() == []


def test_vectors_meet_without_passing_through_the_driver(spark):
    # Made-up vectors, few enough to be broadcast.
    rows = spark.range(40).select(F.col("id").alias("vec_id"), (F.col("id") % 2).alias("label"), F.array(F.col("id").cast("float")).alias("embedding"))
    plan = hard_negatives.hard_negatives(rows, F.col("vec_id") < 5)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [row#" in plan and "BroadcastHashJoin [row#" not in plan
