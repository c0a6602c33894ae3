"""Exact top-k search against brute force, on vectors made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from alertwell.llm import vector_search
from alertwell.llm.vector_search import best_of_block, exact, group_of, layers, top_k


def brute_force(rows, k):
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and i is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, (query_id, query) in enumerate(whole):
        if query_id % 5 == 0:
            scored = [(-sum(a * b for a, b in zip(query, v)), i) for r, (i, v) in enumerate(whole) if r != q and len(v) == len(query)]
            out += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("groups", [(8, 16), (8192, 16384)])
def test_equals_brute_force(spark, monkeypatch, groups):
    monkeypatch.setattr(vector_search, "GROUP_QUERIES", groups[0])
    monkeypatch.setattr(vector_search, "GROUP_VECTORS", groups[1])
    rng = random.Random(3)
    rows = [(i, [float(np.float32(rng.gauss(0, 0.4))) for _ in range(6)]) for i in range(150)]
    rows += [(200 + i, rows[10][1]) for i in range(30)]  # many ties
    rows += [rows[20], (20, rows[21][1]), (300, None), (305, [1.0, None] * 3), (310, [float("nan")] * 6), (315, [float("inf")] * 6)]
    rows += [(400, [0.5, 2.0]), (401, [9.0, -9.0]), (405, [100.0] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, id int").repartition(3)
    got = sorted(tuple(r) for r in top_k(df, F.col("vec_id") % 5 == 0, k=7).collect())
    assert got == brute_force(rows, 7)


def test_bounds_never_hide_a_better_vector():
    rng = np.random.default_rng(1)
    vectors, queries = rng.integers(-200, 200, (700, 9)), rng.integers(-200, 200, (40, 9))
    at, scores = best_of_block(queries, *layers(vectors), 10)
    products = queries @ vectors.T
    order = np.argsort(-products, axis=1, kind="stable")[:, :10]
    assert np.array_equal(at, order) and np.array_equal(scores, np.take_along_axis(products, order, axis=1))
    assert np.array_equal(exact(*layers(vectors)), vectors)


@pytest.mark.parametrize("step", [1000, 20_000])
@pytest.mark.parametrize("groups", [4, 8, 25, 40, 200])
def test_blocks_of_ids_in_file_order_spread_over_all_groups(groups, step):
    blocks = [group_of(np.arange(start, start + 1000), groups) for start in range(0, 16 * groups * step, step)]
    sizes = np.bincount(blocks, minlength=groups)
    assert len(sizes) == groups and sizes.min() > 0 and sizes.max() <= 3 * 16


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_k(df, F.lit(True)).collect() == []
