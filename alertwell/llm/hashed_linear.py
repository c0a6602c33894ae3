"""A logistic model over hashed features: fitted once on a bounded sample, applied to every text.

A text becomes a set of slots, each a feature that is there or not. The fit is
online and FTRL-proximal: every slot has its own learning rate, and slots
without steady evidence keep a weight of exactly zero. Only the other weights,
a short list, travel to the executors, where whole texts are scored in one
narrow job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertwell.llm.tables import free_name, prepare_workers, until_done
from alertwell.llm.words import mix

SLOTS = 1 << 22
ALWAYS = np.zeros(1, dtype=np.uint32)  # the slot that every text has
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.1
EPOCHS = 5
LEAST_TEXTS = 5  # training texts that a feature must occur in

Features = Callable[[list[str]], Iterable[np.ndarray]]  # the slots of each text


def slots_of(kinds: list[np.ndarray]) -> np.ndarray:
    """Slots of feature codes, one array for each kind of feature, with the slot that every text has."""
    slots = np.concatenate([mix(codes, kind) for kind, codes in enumerate(kinds, 1)])
    return np.append((slots % np.uint64(SLOTS - 1) + np.uint64(1)).astype(np.uint32), ALWAYS)


def fit(examples: Iterable[tuple[np.ndarray, float]], start: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights of an FTRL-proximal fit; ``examples`` are distinct slots with a label from 0 to 1.

    The weights come on top of ``start``, the log-odds of every text before any evidence.
    """
    examples = list(examples)
    texts = np.zeros(SLOTS, dtype=np.int32)
    for slots, _ in examples:
        texts[slots] += 1
    examples = [(slots[texts[slots] >= LEAST_TEXTS], label) for slots, label in examples]
    z, n = np.zeros(SLOTS), np.zeros(SLOTS)

    def weights(slots: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[slots]) * np.maximum(np.abs(z[slots]) - L1, 0)
        return -pull / ((BETA + np.sqrt(n[slots])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for slots, label in examples:
            w = weights(slots)
            gap = 1 / (1 + np.exp(-np.clip(start + w.sum(), -35, 35))) - label
            root = np.sqrt(n[slots])
            n[slots] += gap * gap
            z[slots] += gap - (np.sqrt(n[slots]) - root) / ALPHA * w
    every = weights(slice(None))
    used = np.flatnonzero(every)
    return used, every[used]


def learn(examples: DataFrame, start: float = 0.0) -> dict[int, float]:
    """Weights by slot from rows of ``id``, ``label`` and ``slots`` (distinct slots as 32-bit binary).

    One task takes the rows in a fixed order, so their number must be bounded.
    ``start``, the log-odds of a text without evidence, is part of the weight
    that every text has; it stands alone if there is nothing to learn from.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        used, weights = fit(((np.frombuffer(row["slots"], np.uint32), row["label"]) for row in rows), start)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(weights, pa.float64())], names=["slot", "weight"])

    ordered = examples.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id")
    model = {row.slot: row.weight for row in ordered.mapInArrow(run, "slot long, weight double").collect()}
    always = int(ALWAYS[0])
    return model | {always: model.get(always, 0.0) + start}


def with_scores(df: DataFrame, model: dict[int, float], features: Features, text_col: str, score_col: str) -> DataFrame:
    """Adds ``score_col`` (0 to 1), replacing one that exists; a null text counts as empty."""
    prepare_workers(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() != score_col.lower()]
    source = free_name(df.columns, "source_text")
    schema = T.StructType([*df.select(*kept).schema.fields, T.StructField(score_col, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(SLOTS, dtype=np.float32)
        weights[list(shared.value.keys())] = list(shared.value.values())

        def score(slots: np.ndarray) -> float:
            total = float(weights[np.unique(slots[weights[slots] != 0])].sum())
            return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))

        for batch in until_done(batches):
            texts = [text or "" for text in batch.column(batch.num_columns - 1).to_pylist()]
            scores = [score(slots) for slots in features(texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], names=schema.names)

    return df.select(*kept, F.col(f"`{text_col}`").alias(source)).mapInArrow(run, schema)
