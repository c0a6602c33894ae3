"""Period search against a direct least-squares fit, on light curves made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from alertwell.operators import periods
from alertwell.operators.periods import best_periods, trial_frequencies

FREQUENCIES = trial_frequencies(0.1, 3.0, 0.01)


def direct_fit(jd, mag):
    spread = ((mag - mag.mean()) ** 2).sum()
    explained = []
    for f in FREQUENCIES:
        phase = 2 * np.pi * f * (jd - jd[0])
        terms = np.column_stack([np.ones(len(jd)), np.sin(phase), np.cos(phase)])
        explained.append(1 - ((mag - terms @ np.linalg.lstsq(terms, mag, rcond=1e-9)[0]) ** 2).sum() / spread)
    best = int(np.argmax(np.array(explained) >= max(explained) - 1e-9))
    return FREQUENCIES[best], explained[best]


@pytest.mark.parametrize("part", [7, periods.PART])
def test_periods_equal_a_direct_fit(spark, monkeypatch, part):
    monkeypatch.setattr(periods, "PART", part)
    rng = np.random.default_rng(6)
    curves = {("flat", "g"): (np.arange(12.0) + 2461000, np.full(12, 18.5)), ("few", "g"): (np.arange(9.0) + 2461000, rng.normal(18, 1, 9))}
    for i, f in enumerate((0.25, 0.73, 1.9, 2.41)):
        jd = np.sort(2461000 + rng.uniform(0, 90, 40))
        curves[f"star{i}", "gr"[i % 2]] = jd, 18 + 0.5 * np.sin(2 * np.pi * f * jd) + rng.normal(0, 0.05, 40)
    curves["nightly", "r"] = 2461000.0 + np.arange(30), 18 + np.sin(2 * np.pi * 0.3 * np.arange(30))  # 0.7 fits as well
    rows = [(o, b, float(t), float(m)) for (o, b), (jd, mag) in curves.items() for t, m in zip(jd, mag)]
    got = {(r.object_id, r.band): r for r in best_periods(spark.createDataFrame(rows, "object_id string, band string, jd double, mag double"), FREQUENCIES).collect()}
    assert set(got) == set(curves) - {("few", "g")}
    assert got["flat", "g"][2:] == (12, None, None, None)
    for key in set(got) - {("flat", "g")}:
        frequency, explained = direct_fit(*curves[key])
        assert got[key].points == len(curves[key][0])
        assert got[key].frequency == frequency and got[key].period_days == pytest.approx(1 / frequency)
        assert got[key].explained == pytest.approx(explained, abs=1e-7)
    assert got["star1", "r"].frequency == pytest.approx(0.73) and got["nightly", "r"].frequency == pytest.approx(0.3)
