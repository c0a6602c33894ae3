"""Repeated passages against a count of all windows, over texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from alertwell.llm import repeated_passages
from alertwell.llm.queries import documents_without_repeats
from alertwell.llm.repeated_passages import drop_repeated_passages


def plain_rest(texts, length):
    """Per text: its number of words and those outside every window that starts twice or more."""
    words = [re.findall("[^ \t-\r]+", t or "") for t in texts]
    windows = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    rest = []
    for w in words:
        gone = {i + k for i in range(len(w) - length + 1) if windows[tuple(w[i : i + length])] > 1 for k in range(length)}
        rest.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return rest


def made_up_texts(rng, length):
    """Texts over few or many words with passages in common, some cut short, some following each other directly."""
    many = [f"w{i}" for i in range(5000)]
    passages = [rng.choices(many, k=rng.randint(length - 1, 4 * length)) for _ in range(12)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 6)):
            passage = rng.choice(passages)
            cut = rng.randint(0, len(passage) // 2)
            parts += rng.choice([passage, passage[cut:], passage[:-cut or None], rng.choices(many, k=rng.randint(0, 50))])
        texts.append(" ".join(parts))
    texts += [" ".join(rng.choices("ab", k=200)), "x " * 300, "x\n" * (length - 1), "  ".join("abc" * 40), " ".join(many)]
    return texts


@pytest.mark.parametrize("length", [35, 8, 3])
@pytest.mark.parametrize("sent", [0, repeated_passages.SENT_TEXTS])
def test_rest_equals_brute_force(spark, monkeypatch, length, sent):
    monkeypatch.setattr(repeated_passages, "SENT_TEXTS", sent)
    texts = made_up_texts(random.Random(length), length)
    texts += texts[:3] + [None, None, "", " \t", "É\x1c one", "É\x1c one"]
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "id int, text string, t1 string").repartition(7)
    got = {r.id: (r.n_words, r.n_removed, r.kept_text) for r in drop_repeated_passages(df, length).collect()}
    assert [got[i] for i in range(len(texts))] == plain_rest(texts, length)


def test_columns_are_kept_and_names_may_clash(spark):
    df = spark.createDataFrame([("a b c a b c", 1, 2, None), ("a b c a b c", 1, 2, None), ("d", 3, None, 4)], "body string, N_words int, spans int, text int")
    got = drop_repeated_passages(df, 3, "body")
    assert got.columns == ["body", "spans", "text", "kept_text", "n_words", "n_removed"]
    assert sorted((r.spans or 0, r.text or 0, r.kept_text, r.n_words, r.n_removed) for r in got.collect()) == [(0, 4, "d", 1, 0), (2, 0, "", 6, 6), (2, 0, "", 6, 6)]
    assert drop_repeated_passages(df.limit(0), 3, "body").collect() == []


def test_query_digests(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    want = {d.doc_id: (n, gone, sha256(rest.encode()).hexdigest()) for d, (n, gone, rest) in zip(docs, plain_rest([d.text for d in docs], 35))}
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in documents_without_repeats(spark, sf0001).collect()} == want
