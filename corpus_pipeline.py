"""From raw documents to clean, tokenized training data, in five stages.

Each stage takes what the one before it kept. ``run`` writes every stage's
result to the shared checkpoint folder and reads it back, so that a failure
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertwell.llm.backtracking_bpe import encode_texts
from alertwell.llm.decontaminate import drop_contaminated
from alertwell.llm.quality import score_quality, train_quality
from alertwell.llm.queries import tokenizer_path
from alertwell.llm.simhash import keep_one_per_group
from alertwell.llm.tables import free_name, read_table
from alertwell.llm.toxicity import score_toxicity, train_toxicity
from alertwell.session import new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not find toxic."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    score = free_name(docs.columns, "toxicity")
    return score_toxicity(docs, model, score_col=score).where(F.col(score) < 0.5).select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like text rather than debris."""
    score = free_name(docs.columns, "quality")
    return score_quality(docs, train_quality(docs), score_col=score).where(F.col(score) >= 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every near-duplicate group."""
    return keep_one_per_group(docs, shingle_words=4, max_bits=4).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, their number, and whether decoding gives the text back."""
    encoded = encode_texts(docs, tokenizer_path(), exact_col="decodes_exactly")
    return encoded.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    folder = new_workspace(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
