"""Sky matching and transitive grouping on small made-up positions.

The positions are invented for the test: a chain of points 0.8 arcseconds
apart that crosses ra 0/360, a pair near the north pole that differ by 180
degrees in ra, isolated points and a point without a position.
"""

from __future__ import annotations

import itertools
import math
import random

from alertwell.operators.components import component_labels
from alertwell.operators.sky import group_within, match_within

STEP = 0.8 / 3600.0


def points():
    rows = []
    # Chain along ra at dec 10 crossing ra 0: neighbours are linked, the ends are 4 arcseconds apart.
    for i in range(6):
        ra = (359.9995 + i * STEP / math.cos(math.radians(10.0))) % 360.0
        rows.append((100 + i, ra, 10.0))
    # Near the pole: ra differs by 180 degrees, yet the points are 0.72 arcseconds apart.
    rows.append((200, 0.0, 90.0 - 0.36 / 3600.0))
    rows.append((201, 180.0, 90.0 - 0.36 / 3600.0))
    rows.append((300, 45.0, -30.0))
    rows.append((301, 45.0 + 2.0 / 3600.0, -30.0))
    rows.append((400, None, None))
    return rows


def brute_pairs(rows, radius):
    def vec(ra, dec):
        ra, dec = math.radians(ra), math.radians(dec)
        return (math.cos(dec) * math.cos(ra), math.cos(dec) * math.sin(ra), math.sin(dec))

    out = set()
    for (a, ra1, d1), (b, ra2, d2) in itertools.combinations(rows, 2):
        if None in (ra1, d1, ra2, d2):
            continue
        u, v = vec(ra1, d1), vec(ra2, d2)
        cross = (u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0])
        sep = math.degrees(math.atan2(math.sqrt(sum(c * c for c in cross)), sum(x * y for x, y in zip(u, v)))) * 3600
        if sep <= radius:
            out.add((min(a, b), max(a, b)))
    return out


def test_match_within_equals_all_pairs(spark):
    rows = points()
    df = spark.createDataFrame(rows, "id bigint, ra double, dec double")
    got = {
        (r.l_id, r.r_id)
        for r in match_within(df, df, 1.0).where("l_id < r_id").select("l_id", "r_id").collect()
    }
    assert got == brute_pairs(rows, 1.0)
    assert (105, 100) not in got and (100, 101) in got and (200, 201) in got


def test_match_within_time_window(spark):
    left = spark.createDataFrame([(1, 10.0, 5.0, 100.0), (2, 10.0, 5.0, 100.9)], "id bigint, ra double, dec double, t double")
    right = spark.createDataFrame([(9, 10.0, 5.0 + 0.5 / 3600, 100.4)], "id bigint, ra double, dec double, t double")
    got = {(r.l_id, r.r_id) for r in match_within(left, right, 1.0, 0.5).collect()}
    assert got == {(1, 9), (2, 9)}
    got = {(r.l_id, r.r_id) for r in match_within(left, right, 1.0, 0.45).collect()}
    assert got == {(1, 9)}


def test_groups_follow_chains(spark):
    df = spark.createDataFrame(points(), "id bigint, ra double, dec double")
    got = {r.id: r.group_id for r in group_within(df, 1.0).collect()}
    want = {i: 100 for i in range(100, 106)} | {200: 200, 201: 200, 300: 300, 301: 301, 400: 400}
    assert got == want


def test_ten_thousand_sources_at_one_position_are_one_group(spark):
    df = spark.range(7, 10_007).selectExpr("id", "CAST(120.5 AS double) AS ra", "CAST(-4.25 AS double) AS dec")
    assert [tuple(r) for r in group_within(df, 1.0).groupBy("group_id").count().collect()] == [(7, 10_000)]


def test_components_of_a_shuffled_chain(spark):
    ids = list(range(1_000))
    random.Random(5).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(3, 3), (2_001, 2_000), (2_000, 2_001)], "src bigint, dst bigint")
    got = {r.id: r.component for r in component_labels(edges).collect()}
    assert got == {i: 0 for i in range(1, 1_000)} | {2_001: 2_000}


def test_components_without_edges(spark):
    assert component_labels(spark.createDataFrame([], "src bigint, dst bigint")).collect() == []
