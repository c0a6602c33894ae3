"""Toxicity and quality models: accuracy on held-out labels, and odd rows made up for the test."""

from __future__ import annotations

import sys
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from alertwell.llm.quality import bad_likelihoods, chosen_up_to, codes_of, score_quality, train_quality, votes
from alertwell.llm.queries import document_quality, document_toxicity
from alertwell.llm.toxicity import LETTERS, features, score_toxicity, train_toxicity, words_of
from corpus_pipeline import drop_toxic


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    row = scored.agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("right"),
        F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))).alias("found"),
        F.avg(F.when(F.col("toxic") == 0, F.col("predicted"))).alias("wrong"),
    ).first()
    assert row.right > 0.96 and row.found > 0.8 and row.wrong < 0.01


def test_words_are_looked_for_once_in_each_distinct_piece():
    found, places, ends = words_of(["To be, or not to be"] * 50)
    assert found == ["to", "be", "or", "not", "be"]  # "be," and "be" are two pieces
    assert places.tolist() == [0, 1, 2, 3, 0, 4] * 50 and ends.tolist() == list(range(0, 301, 6))


def test_words_are_those_of_the_whole_text_whatever_divides_them():
    between = "".join(f"bΑΣ{chr(c)}Σa " for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    texts = ["", " \n", "don't stop2go snake_case ½ x² İstanbul ΟΔΟΣ", between, "...", "天气很好。 去公园", "one"]
    found, places, ends = words_of(texts)
    for text, (start, end) in zip(texts, pairwise(ends), strict=True):
        assert [found[place] for place in places[start:end]] == LETTERS.findall(text.lower())
    assert [len(slots) for slots in features(["", "one", "one two", "one two one"])] == [1, 4, 8, 13]
    assert [len(slots) for slots in features(["one " * 300_000, "", "one two"] * 2)] == [5 * 300_000 - 2, 1, 8] * 2
    assert list(features([])) == []


def test_quality_agrees_with_labels_it_never_saw(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = document_quality(spark, folder).join(labels, "doc_id").withColumn("good", F.col("good").cast("int"))
    row = scored.agg(
        F.avg(F.when(F.col("quality") == 1, F.col("good"))).alias("kept"),
        F.avg(F.when(F.col("quality") == 0, F.col("good"))).alias("missed"),
    ).first()
    assert row.kept > 0.995 and row.missed < 0.05


@pytest.mark.parametrize("text", [
    "Сегодня хорошая погода, и мы идём гулять в парк.",
    "Σήμερα ο καιρός είναι καλός και πάμε μια βόλτα στο πάρκο.",
    "الطقس جميل اليوم، وسنذهب إلى الحديقة.",
    "今天天气很好。 我们去公园散步， 然后回家。",
])
def test_no_check_finds_clean_text_in_other_scripts_bad(text):
    assert votes(codes_of(text)) == 0


def test_capitals_are_found_in_every_script_that_has_them():
    assert votes(codes_of("КУПИТЕ СЕЙЧАС очень дёшево")) == votes(codes_of("BUY NOW very cheap")) == 0b100


@pytest.mark.parametrize("texts", [1, 12_000, 60_000, 50_000_000_000, 10**14])
def test_a_corpus_of_any_size_gives_examples(texts):
    chosen = (chosen_up_to(texts, 12_000) + 2**63) / 2**64 * texts  # hashes are spread evenly
    assert chosen == pytest.approx(min(texts, 12_000), rel=1e-6)


def test_a_model_without_evidence_says_so(spark):
    with pytest.warns(UserWarning, match="no text to learn quality from"):
        assert train_quality(spark.createDataFrame([(1, None)], "doc_id long, text string")) == {}


def test_likelihoods_follow_agreeing_votes():
    found = bad_likelihoods({0: 9000, 0b11: 400, 0b1: 20, 0b1100: 300})
    assert found[0] < 0.1 and found[0b11] > 0.9 and found[0b1100] > 0.9
    assert bad_likelihoods({}) == {}


@pytest.mark.parametrize("train, score", [
    (lambda df, labels: train_toxicity(df, labels), score_toxicity),
    (lambda df, labels: train_quality(df), score_quality),
])
def test_odd_rows(spark, train, score):
    rows = [(1, None, "a"), (2, "", "b"), (2, "", "b"), (None, "word " * 20_000, "c"), (3, "\n \n", "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source_text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (9, 1), (None, 1)], "doc_id long, toxic int")
    out = score(df, train(df, labels), score_col="SOURCE_TEXT").collect()
    assert len(out) == len(rows) and all(0 <= r["SOURCE_TEXT"] <= 1 for r in out)
    assert score(df.limit(0), train(df.limit(0), labels)).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, None), (2, None)], [(i, i % 2) for i in range(100, 120)], [(i, 1) for i in range(4)]])
def test_documents_stay_without_enough_labels(spark, scratch, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([(i, f"a plain text, number {i}") for i in range(20)] + [(20, None)], "doc_id long, text string")
    assert drop_toxic(spark, docs, scratch).count() == 21
