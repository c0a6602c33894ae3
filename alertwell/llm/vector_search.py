"""Exact top-k search by inner product, with coarse cells to skip most vectors.

Vectors are packed into blocks in two layers: every component rounded down to a
cell, and apart from them the bits that make it exact again. From the cells
alone follows the highest score that a vector can reach. A query scans these
bounds first and then reads the exact layer from the highest bound downwards,
until no bound left can change its k best.

Queries and candidates are both dealt into groups, and each pair of groups is
one small task: no task holds all of either side, and neither side is sent
whole to every executor. What is shuffled is packed blocks and each task's k
best per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertwell.llm.tables import prepare_workers
from alertwell.llm.words import mix

SCALE = 64
CELL = 2  # whole steps that share a cell, told apart by one bit; wide cells give bounds too loose to skip vectors
GROUP_QUERIES, GROUP_VECTORS = 8192, 16384
BLOCK_QUERIES = 512  # compared with a block of vectors at once


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)), F.lit(False))


def layers(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells of whole-number vectors, in bytes where they fit, and the packed bits that make them exact."""
    cells = vectors // CELL
    small = np.int8 if not cells.size or (cells.min() >= -128 and cells.max() <= 127) else np.int64
    return cells.astype(small), np.packbits((vectors % CELL).astype(np.uint8), axis=1)


def exact(cells: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The vectors that ``layers`` took apart."""
    return cells.astype(np.int64) * CELL + np.unpackbits(bits, axis=-1, count=cells.shape[-1])


def best_of_block(queries: np.ndarray, cells: np.ndarray, bits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of each query's ``k`` best vectors; ties go to earlier vectors, fewer if there are fewer.

    ``queries`` are whole 64-bit numbers, the vectors their two layers; one row each.
    """
    n, k = len(cells), min(k, len(cells))
    bounds = queries.astype(np.float64) @ (cells.T.astype(np.float64) * CELL) + np.maximum(queries, 0).sum(axis=1, keepdims=True) * (CELL - 1.0)
    # Sums beyond 2**53 are rounded; the bound stays above them.
    bounds += np.abs(bounds) * 1e-12 + 1e-6
    best_at = np.full((len(queries), k), n)
    best = np.full((len(queries), k), -np.iinfo(np.int64).max)
    active, step, taken = np.arange(len(queries)), 2 * k, 0
    while len(active) and taken < n:
        # Read the next exact vectors in order of their bounds; bounds already read are put out of reach.
        step = min(step, n - taken)
        next_at = np.argpartition(-bounds[active], step - 1, axis=1)[:, :step]
        scores = np.einsum("qd,qsd->qs", queries[active], exact(cells[next_at], bits[next_at]))
        bounds[active[:, None], next_at] = -np.inf
        all_at = np.concatenate([best_at[active], next_at], axis=1)
        all_scores = np.concatenate([best[active], scores], axis=1)
        order = np.lexsort((all_at, -all_scores), axis=1)[:, :k]
        best_at[active] = np.take_along_axis(all_at, order, axis=1)
        best[active] = np.take_along_axis(all_scores, order, axis=1)
        taken += step
        step *= 2
        active = active[bounds[active].max(axis=1) >= best[active, -1]]
    return best_at, best


def group_of(ids: np.ndarray, groups: int) -> int:
    """The group of a block of rows, from its first id.

    Ids are mixed first: those that start the blocks of a file are often
    multiples of the block length, whose remainders leave groups unused.
    """
    return int(mix(ids[:1].astype(np.uint64), 0)[0] % np.uint64(groups))


def _packed(df: DataFrame, group: str, groups: int) -> DataFrame:
    """Rows of ``id`` and ``vector`` (whole numbers), packed into blocks that name their group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy(zero_copy_only=False).astype(np.int64)
            lengths = np.diff(batch["vector"].offsets.to_numpy())
            flat = batch["vector"].flatten().to_numpy()
            for width in np.unique(lengths):  # vectors of different length are never compared
                rows = np.flatnonzero(lengths == width)
                starts = batch["vector"].offsets.to_numpy()[rows] - batch["vector"].offsets[0].as_py()
                vectors = flat[starts[:, None] + np.arange(width)]
                cells, bits = layers(vectors)
                names = {
                    group: [group_of(ids[rows], groups)], "width": [int(width)], "bytes": [cells.itemsize],
                    "ids": [ids[rows].tobytes()], "cells": [cells.tobytes()], "bits": [bits.tobytes()],
                }
                yield pa.RecordBatch.from_pydict(names, schema)

    fields = [(group, pa.int32()), ("width", pa.int32()), ("bytes", pa.int32()), ("ids", pa.binary()), ("cells", pa.binary()), ("bits", pa.binary())]
    schema = pa.schema(fields)
    return df.mapInArrow(run, f"{group} int, width int, bytes int, ids binary, cells binary, bits binary")


def _unpacked(blocks: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, cells and bits of packed blocks, in order of ids and then of the vectors, so alike in every task."""
    ids = np.concatenate([np.frombuffer(b, np.int64) for b in blocks["ids"]])
    cells = np.concatenate([
        np.frombuffer(c, np.int8 if size == 1 else np.int64).reshape(len(i) // 8, width)
        for c, size, width, i in zip(blocks["cells"], blocks["bytes"], blocks["width"], blocks["ids"])
    ])
    bits = np.concatenate([np.frombuffer(b, np.uint8).reshape(len(i) // 8, -(-width // 8)) for b, width, i in zip(blocks["bits"], blocks["width"], blocks["ids"])])
    order = np.lexsort([*bits.T, *cells.T, ids])
    return ids[order], cells[order], bits[order]


def top_k(
    vectors: DataFrame, is_query: Column, *, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE
) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the ``k`` best other rows for every row where ``is_query`` holds.

    The score is the inner product of ``floor(scale * x)`` over all components
    x, an exact whole number; ties go to the smaller id. Vectors that are null
    or hold a null or non-finite component take no part, and only vectors of
    equal length are compared. Only the query's own row is left out: further
    rows with its id are candidates, and each such row asks for itself too.
    Rows without an id take no part.
    """
    prepare_workers(vectors.sparkSession)
    vector = F.col(f"`{vector_col}`")
    rows = vectors.where(usable(vector) & F.col(f"`{id_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    query_groups, vector_groups = 1 + asking // GROUP_QUERIES, 1 + total // GROUP_VECTORS
    names = ["query_id", "q", "width", "query_row", "self_score", "vec_id", "score"]

    def best(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            (query_ids, *query), (ids, cells, bits) = _unpacked(asked), _unpacked(held)
            queries = exact(*query)
            for start in range(0, len(queries), BLOCK_QUERIES):
                part = queries[start : start + BLOCK_QUERIES]
                at, scores = best_of_block(part, cells, bits, k + 1)  # one more, for the query's own row
                row = np.repeat(np.arange(start, start + len(part)), at.shape[1])
                own = np.einsum("qd,qd->q", part, part)
                columns = [query_ids[row], key[0], key[2], row, own[row - start], ids[at.ravel()], scores.ravel()]
                out.append(pd.DataFrame(dict(zip(names, columns))))
        return pd.concat(out) if out else pd.DataFrame(columns=names)

    asked = _packed(rows.where("asks").select("id", "vector"), "q", query_groups)
    held = _packed(rows.select("id", "vector"), "v", vector_groups)
    asked = asked.withColumn("v", F.explode(F.sequence(F.lit(0), F.lit(vector_groups - 1))))
    held = held.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_groups - 1))))
    pair = ["q", "v", "width"]
    found = asked.groupBy(*pair).cogroup(held.groupBy(*pair)).applyInPandas(best, ", ".join(f"{n} long" for n in names))
    query = Window.partitionBy("query_id", "q", "width", "query_row")
    ranked = query.orderBy(F.desc("score"), "vec_id")
    own = (F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("self_score"))
    return (
        found.withColumn("own", own)
        .withColumn("before", F.row_number().over(ranked))
        .withColumn("own_at", F.min(F.when(F.col("own"), F.col("before"))).over(query))
        .where(~F.col("before").eqNullSafe(F.col("own_at")))
        .select("query_id", (F.col("before") - F.when(F.col("own_at") < F.col("before"), 1).otherwise(0)).alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )
