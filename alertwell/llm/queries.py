"""Reports over whole corpus tables, one per operator: small digests of each operator's full output."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertwell.llm.backtracking_bpe import decode_ids, encode_texts
from alertwell.llm.decontaminate import contamination
from alertwell.llm.main_text import extract_main_text
from alertwell.llm.merkle_manifest import verify_rows, write_manifest
from alertwell.llm.quality import score_quality, train_quality
from alertwell.llm.repeated_passages import drop_repeated_passages
from alertwell.llm.simhash import near_duplicate_groups
from alertwell.llm.tables import read_table
from alertwell.llm.token_counts import count_tokens
from alertwell.llm.token_files import read_token_files, write_token_files
from alertwell.llm.toxicity import score_toxicity, train_toxicity
from alertwell.llm.vector_search import top_k

CONTEXT_TOKENS = 1024
END_OF_DOCUMENT = 2


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded: its number of tokens and digests of the ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, tokenizer_path()).select("doc_id", "token_ids")
    return decode_ids(encoded, tokenizer_path()).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    return count_tokens(docs, tokenizer_path()).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to token files and read back: where each starts, its length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    return read_token_files(write_token_files(docs, tokenizer_path(), end_id=END_OF_DOCUMENT))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over four-word shingles and its group of fingerprints linked at four bits."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that lie in a ten-word benchmark passage, which items those come from, and which it has changed."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_items",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from four fifths of the labelled ids; the others are held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and whether it is good enough to train on; no labels are used."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, train_quality(docs)).select(
        "doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("good")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches, among all other rows, of every twentieth embedding."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its passages of 35 words that stand elsewhere too: words removed, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs, length=35).select("doc_id", "n_words", "n_removed", _sha256(F.col("kept_text")).alias("kept_sha256"))


def verified_documents(recorded: DataFrame, received: DataFrame) -> DataFrame:
    """Received documents checked against the manifest of the recorded ones, with a digest of each proof's siblings."""
    manifest = write_manifest(recorded, id_col="doc_id", group_col="source", value_cols=["lang", "n_chars", "text"])
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return verify_rows(received, manifest).select(
        "doc_id", "leaf", "subroot", "root", _sha256(siblings).alias("proof_sha256"), "folded_root", "verified"
    )
