"""Joint offsets against a direct least-squares solution."""

from __future__ import annotations

import numpy as np

from alertwell.operators.calibration import joint_offsets


def direct(rows):
    """Offsets from one dense system whose smallest solution has mean 0 in every linked group."""
    frames, objects = sorted({r[1] for r in rows}), sorted({r[0] for r in rows})
    design = np.zeros((len(rows), len(frames) + len(objects)))
    for i, (o, f, _) in enumerate(rows):
        design[i, frames.index(f)] = design[i, len(frames) + objects.index(o)] = 1
    solved = np.linalg.lstsq(design, np.array([r[2] for r in rows]), rcond=None)[0][: len(frames)]
    group = {f: f for f in frames}
    for _ in frames:
        for o in objects:
            mine = {f for p, f, _ in rows if p == o}
            low = min(group[f] for f in mine)
            group.update({f: low for f in mine})
    out = {}
    for f, x in zip(frames, solved):
        mates = [solved[i] for i, g in enumerate(frames) if group[g] == group[f]]
        out[f] = (len(mates), x - np.mean(mates))
    return out


def test_offsets_of_linked_frames(spark):
    rng = np.random.default_rng(3)
    # A long chain of frames, a crowded group, one frame alone, and an object seen twice in one frame.
    rows = [(f"chain{i}", i + j, float(rng.normal(18, 2))) for i in range(12) for j in (0, 1)]
    rows += [(f"busy{rng.integers(6)}", int(100 + rng.integers(9)), float(rng.normal(20, 1))) for _ in range(80)]
    rows += [("alone", 500, 17.0), ("alone", 500, 19.0)]
    want = direct(rows)
    got = {r.frame: r for r in joint_offsets(spark.createDataFrame(rows, "object string, frame long, mag double")).collect()}
    assert got.keys() == want.keys()
    for frame, (size, offset) in want.items():
        assert got[frame].group_size == size and abs(got[frame].offset - offset) < 1e-5


def test_no_alerts_have_no_offsets(spark):
    assert joint_offsets(spark.createDataFrame([], "object string, frame long, mag double")).count() == 0
