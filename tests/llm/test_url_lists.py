"""Dated URL lists against a plain replay of their history, on addresses made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from alertwell.llm.url_lists import judge_captures, patterns_of
from pyspark.sql import functions as F

START = datetime(2024, 1, 1)
COVERS = {
    "http://a.example.org/x/y?q=1": ["a.example.org", "example.org", "org", "a.example.org/x", "a.example.org/x/y"],
    "HTTPS://User:pw@A.Example.org:8080#top": ["a.example.org", "example.org", "org"],
    "https://example.org/": ["example.org", "org"],
    "not a url": [],
    "": [],
    None: [],
}


def test_patterns(spark):
    df = spark.createDataFrame([(u,) for u in COVERS], "url string")
    assert {r.url: r.p for r in df.select("url", patterns_of(F.col("url")).alias("p")).collect()} == COVERS


def test_equals_replay(spark):
    rng = random.Random(4)
    patterns = ["example.org", "A.example.org/", "a.example.org/x", "org", "other.net"]
    entries = [(rng.choice(patterns), START + timedelta(days=rng.randint(0, 400)), rng.random() < 0.6) for _ in range(60)]
    entries += [(None, START, True), ("example.org", None, True), ("example.org", START, None)]
    captures = [(u, START + timedelta(days=rng.randint(-30, 500))) for u in COVERS for _ in range(40)] + [("https://example.org/", None)]
    captures += captures[:5] + [("https://example.org/", entries[0][1])]

    def replay(url, time):
        state = {}
        for pattern, at, listed in sorted((e for e in entries if None not in e), key=lambda e: (e[1], not e[2])):
            if time is not None and at <= time:
                state[pattern.lower().rstrip("/")] = listed
        on = [p for p in COVERS[url] if state.get(p)]
        return max(on, key=lambda p: (len(p), p)) if on else None

    df = spark.createDataFrame([(u, t, "x", 1, "kept") for u, t in captures], "url string, fetched_at timestamp, listed string, pattern int, asked_url string")
    got = judge_captures(df, spark.createDataFrame(entries, "pattern string, at timestamp, listed boolean")).collect()
    assert sorted(((r.url, r.fetched_at, r.list_pattern) for r in got), key=str) == sorted(((u, t, replay(u, t)) for u, t in captures), key=str)
    assert all(r.listed == (r.list_pattern is not None) and (r.pattern, r.asked_url) == (1, "kept") for r in got)
    empty = spark.createDataFrame([], "pattern string, at timestamp, listed boolean")
    assert judge_captures(df, empty).where("listed").count() == 0
