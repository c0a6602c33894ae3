"""Reports over decoded alerts, checked against brute-force versions.

The decoded fields come from the decode job (itself checked against Spark's
own Avro reader); each report is then recomputed here in plain Python over
those rows (all pairs for sky matching, union-find for grouping) and the
Spark result must match it row for row.
"""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from alertwell.plans import alert_reports
from alertwell.plans.common import decoded, valid_of
from tests.util import bag

KEEP = ("topic", "partition", "offset", "timestampType", "timestamp")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rows_of(spark, folder, project, payload):
    df = decoded(spark, folder, project, payload, keep=KEEP)
    return [r.asDict(recursive=True) for r in df.withColumn("ts_us", F.unix_micros("timestamp")).collect()]


def coord(r):
    return (r["topic"], r["partition"], r["offset"])


def sep_arcsec(ra1, dec1, ra2, dec2):
    """Angle between unit vectors via atan2(|a x b|, a . b), independent of the haversine form."""
    def vec(ra, dec):
        ra, dec = math.radians(ra), math.radians(dec)
        return (math.cos(dec) * math.cos(ra), math.cos(dec) * math.sin(ra), math.sin(dec))

    a, b = vec(ra1, dec1), vec(ra2, dec2)
    cx = a[1] * b[2] - a[2] * b[1]
    cy = a[2] * b[0] - a[0] * b[2]
    cz = a[0] * b[1] - a[1] * b[0]
    dot = a[0] * b[0] + a[1] * b[1] + a[2] * b[2]
    return math.degrees(math.atan2(math.sqrt(cx * cx + cy * cy + cz * cz), dot)) * 3600.0


def test_topic_delivery_summary(spark, folder):
    rows = rows_of(spark, folder, "ztf", "object_id string")
    per = defaultdict(list)
    for r in rows:
        per[r["topic"]].append(r)
    want = []
    for topic, rs in per.items():
        times = [-1 if r["timestampType"] == -1 else r["ts_us"] // 1000 for r in rs]
        want.append((
            topic, len(rs), len({r["object_id"] for r in rs if r["object_id"] is not None}),
            max(r["offset"] for r in rs), max(times),
        ))
    got = alert_reports.topic_delivery_summary(spark, folder).collect()
    assert want
    assert bag(got) == bag(want)


def test_latest_alert_per_object(spark, folder):
    rows = rows_of(spark, folder, "ztf", f"alert_id bigint, object_id string, candidate {alert_reports.ZTF_CANDIDATE}")
    best = {}
    for r in rows:
        if r["object_id"] is None:
            continue
        jd = r["candidate"]["jd"] if r["candidate"] else None
        key = (jd is None, -(jd or 0.0), coord(r))
        if r["object_id"] not in best or key < best[r["object_id"]][0]:
            best[r["object_id"]] = (key, r)
    want = []
    for obj, (_, r) in best.items():
        c = r["candidate"] or {}
        want.append((obj, r["alert_id"], c.get("jd"), c.get("band"), c.get("mag"), c.get("ra"), c.get("dec"), *coord(r)))
    got = alert_reports.latest_alert_per_object(spark, folder).collect()
    assert bag(got, 4) == bag(want, 4)


def test_object_summary(spark, folder):
    rows = rows_of(spark, folder, "ztf", "alert_id bigint, object_id string, "
                   "candidate struct<jd:double,band:string,ra:double,dec:double,mag:float>")
    per = defaultdict(list)
    for r in rows:
        if r["object_id"] is not None:
            per[r["object_id"]].append(r)
    want = []
    for obj, rs in per.items():
        cands = [r["candidate"] or {} for r in rs]

        def vals(name):
            return [c.get(name) for c in cands if c.get(name) is not None]

        def mean(xs):
            return sum(xs) / len(xs) if xs else None

        want.append((
            obj, len(rs), len({r["alert_id"] for r in rs if r["alert_id"] is not None}),
            min(vals("jd"), default=None), max(vals("jd"), default=None), sorted(set(vals("band"))),
            mean(vals("ra")), mean(vals("dec")), min(vals("mag"), default=None),
        ))
    got = alert_reports.object_summary(spark, folder).collect()
    assert bag(got, 4) == bag(want, 4)


def test_lsst_object_summary(spark, folder):
    rows = rows_of(spark, folder, "lsst", "dia_source struct<source_id:bigint,object_id:bigint,mjd:double,"
                   "ra:double,dec:double,band:string,psf_flux:double>")
    per = defaultdict(list)
    for r in rows:
        src = r["dia_source"] or {}
        if src.get("object_id") is not None:
            per[src["object_id"]].append(src)
    want = []
    for obj, srcs in per.items():
        def vals(name):
            return [s[name] for s in srcs if s.get(name) is not None]

        ras, decs = vals("ra"), vals("dec")
        want.append((
            obj, len(srcs), len(set(vals("source_id"))),
            min(vals("mjd"), default=None), max(vals("mjd"), default=None), sorted(set(vals("band"))),
            sum(ras) / len(ras) if ras else None, sum(decs) / len(decs) if decs else None,
            max(vals("psf_flux"), default=None),
        ))
    got = alert_reports.lsst_object_summary(spark, folder).collect()
    assert want
    assert bag(got, 4) == bag(want, 4)


def test_field_night_coverage(spark, folder):
    rows = rows_of(spark, folder, "ztf", "object_id string, candidate struct<jd:double,band:string,field_id:bigint>")
    per = defaultdict(list)
    for r in rows:
        c = r["candidate"] or {}
        if c.get("field_id") is None or c.get("jd") is None:
            continue
        seconds = (c["jd"] - 2440587.5) * 86400.0
        night = datetime.date(1970, 1, 1) + datetime.timedelta(days=math.floor(seconds / 86400.0))
        per[(c["field_id"], night)].append((r["object_id"], c.get("band")))
    want = [
        (field, night, len(xs), len({o for o, _ in xs if o is not None}), sorted({b for _, b in xs if b is not None}))
        for (field, night), xs in per.items()
    ]
    got = alert_reports.field_night_coverage(spark, folder).collect()
    assert want
    assert bag(got) == bag(want)


def test_object_light_curve(spark, folder):
    rows = rows_of(spark, folder, "ztf", "object_id string, candidate struct<jd:double,band:string,mag:float,"
                   "mag_err:float>, prv_candidates array<struct<jd:double,band:string,mag:float,limit_mag:float>>")
    best = {}

    def offer(key, rank, r, idx, value):
        order = (rank, coord(r), idx)
        if key not in best or order > best[key][0]:
            best[key] = (order, value)

    for r in rows:
        if r["object_id"] is None:
            continue
        c = r["candidate"]
        if c is not None:
            offer((r["object_id"], c["jd"], c["band"]), 1, r, 0, (c["mag"], c["mag_err"], None, True))
        for i, p in enumerate(r["prv_candidates"] or []):
            if p is None:
                continue
            offer((r["object_id"], p["jd"], p["band"]), 0, r, i, (p["mag"], None, p["limit_mag"], p["mag"] is not None))
    want = [(*k, *v) for k, (_, v) in best.items()]
    got = alert_reports.object_light_curve(spark, folder).collect()
    assert want
    assert bag(got, 4) == bag(want, 4)


def test_lsst_light_curve(spark, folder):
    rows = rows_of(spark, folder, "lsst", "dia_source struct<source_id:bigint,object_id:bigint,mjd:double,"
                   "band:string,psf_flux:double,psf_flux_err:double>, "
                   "prv_sources array<struct<source_id:bigint,mjd:double,band:string,psf_flux:double>>")
    best = {}

    def offer(key, rank, r, idx, value):
        order = (rank, coord(r), idx)
        if key not in best or order > best[key][0]:
            best[key] = (order, value)

    for r in rows:
        s = r["dia_source"]
        if s is None or s["object_id"] is None:
            continue
        offer((s["object_id"], s["source_id"]), 1, r, 0, (s["mjd"], s["band"], s["psf_flux"], s["psf_flux_err"], True))
        for i, p in enumerate(r["prv_sources"] or []):
            if p is None:
                continue
            offer((s["object_id"], p["source_id"]), 0, r, i, (p["mjd"], p["band"], p["psf_flux"], None, False))
    want = [(*k, *v) for k, (_, v) in best.items()]
    got = alert_reports.lsst_light_curve(spark, folder).collect()
    assert want
    assert bag(got, 4) == bag(want, 4)


def test_approx_distinct_objects_within_tolerance(spark, folder):
    exact = defaultdict(lambda: [0, set()])
    for project, payload, obj, days in (
        ("ztf", "object_id string, candidate struct<jd:double>", lambda r: r["object_id"],
         lambda r: r["candidate"]["jd"] - 2440587.5 if r["candidate"] and r["candidate"]["jd"] is not None else None),
        ("lsst", "dia_source struct<object_id:bigint,mjd:double>",
         lambda r: None if not r["dia_source"] or r["dia_source"]["object_id"] is None else str(r["dia_source"]["object_id"]),
         lambda r: r["dia_source"]["mjd"] - 40587.0 if r["dia_source"] and r["dia_source"]["mjd"] is not None else None),
    ):
        for r in rows_of(spark, folder, project, payload):
            d = days(r)
            key = (project, None if d is None else math.floor(d))
            exact[key][0] += 1
            if obj(r) is not None:
                exact[key][1].add(obj(r))
    got = alert_reports.approx_distinct_objects(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        day = None if r["day"] is None else (r["day"].toordinal() - 719163)
        alerts, objects = exact[(r["project"], day)]
        assert r["alerts"] == alerts
        assert abs(r["objects_approx"] - len(objects)) <= 0.02 * len(objects)


def test_cross_survey_match_equals_all_pairs(spark, folder):
    ztf = {(r["alert_id"], r["candidate"]["ra"], r["candidate"]["dec"], r["candidate"]["jd"])
           for r in rows_of(spark, folder, "ztf", "alert_id bigint, candidate struct<jd:double,ra:double,dec:double>")
           if r["candidate"] and None not in (r["candidate"]["ra"], r["candidate"]["dec"], r["candidate"]["jd"])}
    lsst = {(r["alert_id"], r["dia_source"]["ra"], r["dia_source"]["dec"], r["dia_source"]["mjd"] + 2400000.5)
            for r in rows_of(spark, folder, "lsst", "alert_id bigint, dia_source struct<mjd:double,ra:double,dec:double>")
            if r["dia_source"] and None not in (r["dia_source"]["ra"], r["dia_source"]["dec"], r["dia_source"]["mjd"])}
    want = {}
    for za, zra, zdec, zt in ztf:
        for la, lra, ldec, lt in lsst:
            s = sep_arcsec(zra, zdec, lra, ldec)
            if s <= 1.5 and abs(zt - lt) <= 0.5:
                want.setdefault((za, la), (s, zt - lt))
    got = {(r["ztf_alert_id"], r["lsst_alert_id"]): (r["sep_arcsec"], r["dt_days"])
           for r in alert_reports.cross_survey_match(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (s, dt) in want.items():
        assert got[k][0] == pytest.approx(s, abs=1e-6)
        assert got[k][1] == pytest.approx(dt, abs=1e-9)


def test_dia_source_association_equals_union_find(spark, folder):
    points = {}
    for r in rows_of(spark, folder, "lsst", "dia_source struct<source_id:bigint,object_id:bigint,ra:double,dec:double>"):
        s = r["dia_source"]
        if s and s["object_id"] is None and s["source_id"] is not None:
            points.setdefault(s["source_id"], (s["ra"], s["dec"]))
    parent = {p: p for p in points}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ids = sorted(points)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if None not in (*points[a], *points[b]) and sep_arcsec(*points[a], *points[b]) <= 1.0:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for p in ids:
        members[find(p)].append(p)
    want = [(p, min(ms), len(ms)) for ms in members.values() for p in ms]
    got = alert_reports.dia_source_association(spark, folder).collect()
    assert bag(got) == bag(want)


def test_lsst_flag_summary(spark, folder):
    rows = rows_of(spark, folder, "lsst", "flags map<string,boolean>")
    per = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        for name, value in (r["flags"] or {}).items():
            per[name][0] += 1
            per[name][1] += value is True
            per[name][2] += value is False
    want = [(name, n, t, f, t / len(rows)) for name, (n, t, f) in per.items()]
    got = alert_reports.lsst_flag_summary(spark, folder)
    assert got.columns == ["flag", "alerts_with_flag", "set_true", "set_false", "share_true"]
    assert bag(got.collect()) == bag(want)


def test_resent_alerts(spark, folder):
    md5 = {coord(r): r["md5"] for r in valid_of(spark, folder, "ztf")
           .select("topic", "partition", "offset", F.md5("value").alias("md5")).collect()}
    per = defaultdict(list)
    for r in rows_of(spark, folder, "ztf", "alert_id bigint"):
        per[r["alert_id"]].append(coord(r))
    want = []
    for alert_id, cs in per.items():
        if len(cs) < 2:
            continue
        cs.sort()
        want.append((alert_id, len(cs), [f"{t}:{p}:{o}" for t, p, o in cs], len({md5[c] for c in cs}) == 1))
    got = alert_reports.resent_alerts(spark, folder)
    assert got.columns == ["alert_id", "copies", "coordinates", "same_packet"]
    assert bag(got.collect()) == bag(want)
