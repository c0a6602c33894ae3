"""Benchmark phrases in texts, against brute force on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from alertwell.llm import decontaminate as d


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items, size=10):
    out = []
    for doc_id, text in docs:
        words, hit, named = plain_words(text), set(), set()
        for item_id, item in items:
            terms = plain_words(item)
            runs = [terms[i : i + size] for i in range(max(1, len(terms) - size + 1))] if terms else []
            for run in runs:
                for at in range(len(words) - len(run) + 1):
                    if words[at : at + len(run)] == run:
                        hit |= set(range(at, at + len(run)))
                        named |= {str(item_id)} if item_id is not None else set()
        out.append((doc_id, len(words), len(hit), sorted(named)))
    return sorted(out, key=str)


def near_by_brute_force(docs, items, size=10):
    """Items with a phrase of which four fifths of the different words stand around one of its two rarest words."""
    counts = Counter(word for _, text in docs for word in plain_words(text))
    out = []
    for doc_id, text in docs:
        words, named = plain_words(text), set()
        for item_id, item in items:
            terms = plain_words(item)
            for run in [terms[i : i + size] for i in range(max(1, len(terms) - size + 1))] if terms and item_id is not None else []:
                rarest = {w for _, _, w in sorted((counts[w], place, w) for place, w in enumerate(run) if counts[w])[:2]}
                windows = (set(words[max(0, at - size + 1) : at + size]) for at, word in enumerate(words) if word in rarest)
                if any(len(window & set(run)) >= 0.8 * len(set(run)) for window in windows):
                    named.add(str(item_id))
        out.append((doc_id, len(words), sorted(named)))
    return sorted(out, key=str)


def tables(spark):
    rng = random.Random(6)
    vocabulary = ["the", "of", "É", "é2", "x", *(f"w{i}" for i in range(40))]
    text = lambda n: " ".join(rng.choices(vocabulary, weights=[30, 20, 5, 5, 5] + [1] * 40, k=n))
    items = [(i, text(rng.choice([3, 9, 10, 14, 30]))) for i in range(25)]
    items += [(25, items[0][1]), (25, "the " * 12), (None, text(12)), (40, None), (41, " ?! "), (42, "The-of")]
    docs = [(i, text(rng.choice([0, 2, 60, 200]))) for i in range(40)]
    docs += [(100 + i, f"{text(5)}. {item or ''}!, {text(4)} {(item or '')[4:]}") for i, (_, item) in enumerate(items)]
    docs += [(1, None), (7, docs[7][1]), (7, "the of the of"), (None, items[5][1].upper()), (900, "the " * 3000)]
    columns = "doc_id long, text string, word string, key int"
    return docs, items, spark.createDataFrame([(i, t, "x", 0) for i, t in docs], columns), spark.createDataFrame(items, "item_id long, text string")


def test_equals_brute_force(spark, monkeypatch):
    docs, items, docs_df, items_df = tables(spark)
    want = brute_force(docs, items)
    found = d.contamination(docs_df, items_df).collect()
    assert sorted((tuple(r)[:4] for r in found), key=str) == want
    near = near_by_brute_force(docs, items)
    assert sorted(((r.doc_id, r.n_words, r.near_items) for r in found), key=str) == near
    assert all(set(r["items"]) <= set(r.near_items) for r in found)
    assert sum(n_hit > 0 for _, _, n_hit, _ in want) > 20
    monkeypatch.setattr(d, "SENT_BYTES", 0)  # a benchmark too large to send to all executors or to look for at once
    monkeypatch.setattr(d, "WORDS_PER_SCAN", 30)
    found = d.contamination(docs_df, items_df).collect()
    assert sorted((tuple(r)[:4] for r in found), key=str) == want
    assert sorted(((r.doc_id, r.n_words, r.near_items) for r in found), key=str) == near


def test_empty_tables(spark):
    _, _, docs_df, items_df = tables(spark)
    assert d.contamination(docs_df.limit(0), items_df).collect() == []
    assert d.contamination(docs_df, items_df.limit(0)).where("n_hit > 0 OR size(items) > 0").count() == 0


def test_rows_are_dropped_by_their_own_text(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(1, passage), (1, "clean"), (None, f"so {passage}"), (None, "clean too"), (2, None), (None, None)]
    docs, items = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, passage)], "item_id int, text string")
    kept = d.drop_contaminated(docs, items)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, "clean"), (None, "clean too"), (2, None), (None, None)], key=str)


def test_changed_passages_are_near(spark):
    passage = [f"w{i}" for i in range(15)]
    changed, moved, cut = passage[:7] + ["new"] + passage[8:], passage[5:] + passage[:5], passage[:6]
    rows = [(i, " ".join(["so", *words, "on"])) for i, words in enumerate([passage, changed, moved, cut])]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "unseen words only"), (3, "w1 unseen w2")], "item_id int, text string")
    found = {r.doc_id: (r.n_hit, r["items"], r.near_items) for r in d.contamination(docs, items).collect()}
    assert found == {0: (15, ["1"], ["1"]), 1: (0, [], ["1"]), 2: (10, ["1"], ["1"]), 3: (0, [], [])}
