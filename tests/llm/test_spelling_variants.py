"""Spelling variants against a comparison of every two words, over words made up for the test."""

from __future__ import annotations

import random

import pytest

from alertwell.llm import spelling_variants as variants
from alertwell.llm.spelling_variants import Acceptor, Composition, count_words, near_words, spelling_variants


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def made_up_words(rng, letters, n, longest, least=1):
    return sorted({"".join(rng.choices(letters, k=rng.randint(least, longest))) for _ in range(n)})


def test_the_acceptor_is_the_smallest():
    acceptor = Acceptor(["bar", "bars", "car", "cars"])
    assert len(acceptor.moves) == 5  # b and c lead to one state; so do the rest of both
    assert len(Acceptor([]).moves) == 1


@pytest.mark.parametrize("letters, n, longest", [("ab", 60, 6), ("abcd", 300, 7), ("aébÿ", 100, 5)])
def test_composition_finds_each_pair_once(letters, n, longest):
    words = made_up_words(random.Random(n), letters, n, longest)
    want = sorted(tuple(sorted((a, b))) for i, a in enumerate(words) for b in words[i + 1 :] if one_edit(a, b))
    assert sorted(tuple(sorted(pair)) for pair in Composition(Acceptor(words)).pairs()) == want


@pytest.mark.parametrize("part", [5, variants.PART])
def test_near_words_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(variants, "PART", part)
    words = made_up_words(random.Random(part), "abc", 350, 8, least=2)
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = sorted(map(tuple, near_words(df).collect()))
    assert got == sorted((a, b, i) for a in words for i, b in enumerate(words) if one_edit(a, b))


def test_forms_roots_and_counts(spark):
    texts = {"letter": 125, "lettes": 25, "lettess": 5, "Lettér": 5, "letterx": 4, "shorty": 6, "abc": 90, "colour": 30, "colouR": 30, "colous": 12}
    rows = [(None, 1), ("", 2), ("12 . 中", 3)] + [((word + "-") * n, 4) for word, n in texts.items()]
    df = spark.createDataFrame(rows, "text string, word int")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(df).collect()}
    assert got == {
        "letter": (None, "letter", 125, 2, None),
        "lettes": ("letter", "letter", 25, 2, 125),
        "lettess": ("lettes", "letter", 5, 1, 25),
        "lettér": ("letter", "letter", 5, 1, 125),
        "shorty": (None, "shorty", 6, 0, None),
        "colour": (None, "colour", 60, 1, None),
        "colous": ("colour", "colour", 12, 1, 60),
    }
    assert spelling_variants(df.limit(0)).collect() == []


def test_ties_go_to_the_first_in_code_point_order(spark):
    text = "abcdeé " * 50 + "abcdez " * 50 + "abcdeb " * 10
    got = {r.word: r.form for r in spelling_variants(spark.createDataFrame([(text,)], "text string")).collect()}
    assert got == {"abcdeé": None, "abcdez": None, "abcdeb": "abcdez"}


def test_words_are_counted_over_all_texts(spark):
    df = spark.createDataFrame([("one two One",), ("two three",)], "text string")
    assert {r.word: r.n for r in count_words(df).collect()} == {"one": 2, "two": 2, "three": 1}
