"""The BPE encoder and decoder against the tokenizers library, on texts made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from alertwell.llm.backtracking_bpe import decode_ids, encode_texts, piece_encoder

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
TEXTS = [
    None, "", " ", "\n", "a", "Hello  world\n\n it's  ", "x <|endoftext|> y<|endoftext|>", "<|endoftext|>", "a" * 3000,
    " " * 500 + "x", "é€𝄞 für l'été\t\tniño", "\x1c\x1d \x85　z", "it'll\n\nGo\n \nnow 123 ½ ３", "ab" * 999 + "\n",
    "one two\nthree.\nFour, five ", "\n lead", "don't!'s ''s", "é€𝄞 7x\n" * 15_000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_whole_texts_round_trip(spark, library):
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "id int, text string, source_text string")
    rows = decode_ids(encode_texts(df, FILE), FILE).orderBy("id").collect()
    assert [r.source_text for r in rows] == ["kept"] * len(TEXTS)
    for row, text in zip(rows, TEXTS):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.token_ids), "<u4").tolist() == want
        assert row.decoded == library.decode(want, skip_special_tokens=False) == (text or "")


def test_random_joins_of_tokens_encode_like_the_library(library):
    with open(FILE, encoding="utf-8") as f:
        encoder = piece_encoder(f.read())
    rng = random.Random(3)
    tokens = [b.decode("utf-8", "ignore") for b in encoder.bpe.tokens.values()]
    for _ in range(2000):
        text = "".join(rng.choice(tokens) for _ in range(rng.randint(1, 10)))
        assert np.frombuffer(encoder.encode_text(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_cut_ids_decode_with_replacement_characters(spark, library):
    ids = library.encode("€𝄞").ids
    cuts = [(n, np.array(ids[:n], "<u4").tobytes()) for n in range(len(ids) + 1)] + [(99, None)]
    got = {r.n: r.decoded for r in decode_ids(spark.createDataFrame(cuts, "n int, token_ids binary"), FILE).collect()}
    assert got == {n: library.decode(ids[:n], skip_special_tokens=False) for n in range(len(ids) + 1)} | {99: ""}


def test_texts_that_decode_exactly(spark):
    docs = spark.createDataFrame([(1, "Ünï\n  codé 7"), (2, None), (3, "")], "doc_id int, text string")
    got = encode_texts(docs, FILE, exact_col="same")
    assert got.columns == ["doc_id", "text", "token_ids", "same"] and [r.same for r in got.collect()] == [True] * 3


def test_empty_table(spark):
    df = spark.createDataFrame([], "token_ids int, text string")
    assert encode_texts(df, FILE).dtypes == [("text", "string"), ("token_ids", "binary")]
    assert encode_texts(df, FILE).count() == 0
