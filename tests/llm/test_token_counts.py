"""Token counts against the tokenizers library, on texts made up for the test."""

from __future__ import annotations

import os
import random
import time

import pytest
from tokenizers import Tokenizer

from alertwell.llm.byte_bpe import ByteBpe
from alertwell.llm.token_counts import Counter, count_tokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_counts_equal_the_library(library):
    rng = random.Random(8)
    counter = Counter(ByteBpe.load(FILE))
    tokens = [b.decode("utf-8", "ignore") for b in counter.bpe.tokens.values()]
    texts = ["".join(rng.choice(tokens) for _ in range(rng.randint(0, 30))) for _ in range(1500)]
    texts += ["", "a", "aaa", "a" * 4001, "abab" * 500, "  \n x<|endoftext|>é", "".join(rng.choices("abcde", k=9000))]
    assert counter.count(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "ab", "a", "aaaaaaab", "etaoinshr", "é中a"])
def test_very_long_words(library, letters):
    counter, rng = Counter(ByteBpe.load(FILE)), random.Random(3)
    texts = ["".join(rng.choices(letters, k=n)) for n in (2001, 2500, 30_000)] + ["the" * 9000 + "".join(rng.choices(letters, k=5000)) * 3]
    assert counter.count(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_a_word_of_a_million_letters_takes_seconds(library):
    text = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    start = time.process_time()
    counted = Counter(ByteBpe.load(FILE)).count([text])
    assert time.process_time() - start < 60
    assert counted == [len(library.encode(text, add_special_tokens=False).ids)]


def test_columns_and_nulls(spark, library):
    df = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, "two words", None)], "n_tokens int, text string, source_text string")
    got = sorted((r.source_text or "", r.n_tokens) for r in count_tokens(df, FILE).collect())
    assert got == [("", len(library.encode("two words").ids)), ("x", 0), ("x", 0)]
    assert count_tokens(df.limit(0), FILE).collect() == []
