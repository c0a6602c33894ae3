"""Reading the corpus tables, naming temporary columns and preparing Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from alertwell.session import prepare_workers


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``benchmark``, ...) of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def free_name(taken: Iterable[str], wanted: str) -> str:
    """``wanted``, with underscores added while a column of that name (in any case) exists."""
    lower = {c.lower() for c in taken}
    while wanted.lower() in lower:
        wanted = f"_{wanted}"
    return wanted


def until_done(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's batches; after the last one the worker, which may idle from then on, returns the memory they took."""
    yield from batches
    pa.default_memory_pool().release_unused()


def share_tokenizer(df: DataFrame, tokenizer_file: str) -> Broadcast:
    """The file's text (a few megabytes at most) on every executor; the driver alone reads the file."""
    prepare_workers(df.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())
