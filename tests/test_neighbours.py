"""Neighbour distances and the features of light curves against direct computation."""

from __future__ import annotations

import numpy as np
import pytest

from alertwell.operators import neighbours


@pytest.mark.parametrize("box", [2000, 7])
def test_distances_equal_a_full_comparison(spark, monkeypatch, box):
    monkeypatch.setattr(neighbours, "BOX", box)
    rng = np.random.default_rng(5)
    spread_out = rng.standard_cauchy((120, 3)).round(3).tolist()
    rows = [("g", p) for p in spread_out] + [("g", spread_out[0])] * 9 + [("g", spread_out[1])] * 3
    rows += [("r", [float(i), 0.0, 0.0]) for i in range(6)] + [("i", [1.0, 2.0, 3.0])] * 4
    got = {(r.family, tuple(r.point)): r.distance for r in neighbours.neighbour_distances(spark.createDataFrame(rows, "family string, point array<double>"), 5).collect()}
    assert len(got) == len({(f, tuple(p)) for f, p in rows})
    for (family, point), distance in got.items():
        away = sorted(float(np.linalg.norm(np.subtract(p, point))) for f, p in rows if f == family)[1:]
        assert distance == (pytest.approx(away[4]) if len(away) >= 5 else None)
