"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; each is the majority over the hashes of
its word shingles, so texts that share most shingles differ in few bits. To
find all fingerprints within a few bits, the 64 bits are cut into blocks.
Two fingerprints that differ in at most ``d`` of ``m`` blocks agree on some
``m - d`` whole blocks, so they meet in one bucket for each choice of blocks,
where their distance is checked. ``m`` grows with the number of fingerprints,
which keeps buckets small at any size and never loses a pair.

Equal fingerprints count once. A bucket of many different ones is cut into
tiles that separate tasks check, and a tile returns just enough links to hold
its groups together, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertwell.llm.tables import free_name, prepare_workers, until_done
from alertwell.operators.components import component_labels
from alertwell.session import state_root

BITS = 64
SEED = 42
TILE = 2048  # fingerprints of one bucket that one task compares with as many others


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text, as an unsigned 64-bit number; 0 without words.

    A-Z are lower-cased and words end at ASCII white space. Repeated shingles
    count each time; a text of fewer words is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[shingle_words - 1 :].tolist() or [len(joined)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last)], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprints(df: DataFrame, text_col: str = "text", out: str = "fingerprint", shingle_words: int = 4) -> DataFrame:
    """Adds ``out`` (long, the fingerprint's 64 bits); a null text has the fingerprint of an empty one, 0."""
    prepare_workers(df.sparkSession)
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() != out.lower()]
    source = free_name(df.columns, "source_text")
    schema = T.StructType([*df.select(*kept).schema.fields, T.StructField(out, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in until_done(batches):
            prints = np.array([fingerprint(t.as_py() or "", shingle_words) for t in batch.column(batch.num_columns - 1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints.view(np.int64))], names=schema.names)

    return df.select(*kept, F.col(f"`{text_col}`").alias(source)).mapInArrow(run, schema)


def block_masks(n: int, max_bits: int) -> list[int]:
    """Bit masks, one per choice of blocks, under which any two of ``n`` prints within ``max_bits`` agree somewhere."""
    blocks = max_bits + 1
    while BITS * (blocks - max_bits) / blocks < np.log2(max(n, 2)) and blocks < BITS:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(block, blocks - max_bits)]


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """For each group of prints connected by steps of at most ``max_bits``, a link from its first print to every other."""
    links: list[tuple[int, int]] = []
    left = prints
    while len(left) > 1:
        first, frontier, left = int(left[0]), [left[0]], left[1:]
        while frontier and len(left):
            near = np.bitwise_count(left ^ frontier.pop()) <= max_bits
            if near.any():
                found = left[near]
                links += [(first, x) for x in found.tolist()]
                frontier += list(found)
                left = left[~near]
    return links


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``max_bits`` of each other."""
    masks = block_masks(prints.count(), max_bits)
    print_col = F.col("fingerprint")
    keys = [F.struct(F.lit(i).alias("choice"), print_col.bitwiseAND(_signed(m)).alias("bits")) for i, m in enumerate(masks)]
    placed = prints.select("fingerprint", F.inline(F.array(*keys)))
    shared = placed.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    slices = F.ceil(F.col("n") / TILE)
    own = F.pmod(F.xxhash64("fingerprint"), slices).cast("int")
    tiles = (
        placed.join(shared, ["choice", "bits"])
        .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), slices.cast("int") - 1)).alias("other"))
        .select("choice", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint")
    )
    tile = ["choice", "bits", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((5, 0), dtype=np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                held = np.concatenate([held, np.array([c.to_numpy() for c in batch.columns], dtype=np.int64)], axis=1)
            if not held.shape[1]:
                continue
            changes = np.flatnonzero((held[:4, 1:] != held[:4, :-1]).any(axis=0)) + 1
            bounds = [0, *changes.tolist()]
            if batch is None:
                bounds.append(held.shape[1])
            links = [
                link
                for a, b in zip(bounds, bounds[1:])
                if b - a > 1
                for link in spanning_links(held[4, a:b].view(np.uint64), max_bits)
            ]
            held = held[:, bounds[-1] :]
            ends = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return tiles.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(run, "a long, b long").distinct()


def near_duplicate_groups(
    df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """(``id_col``, ``fingerprint``, ``component_id``) for every row.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the row's own included. Null and empty texts
    are copies of each other. Rows that repeat an id appear as often; a null
    id takes its group's smallest, which is null if the group has no other.
    """
    state_root(df.sparkSession)
    rows = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    prints = with_fingerprints(rows, shingle_words=shingle_words).select("id", "fingerprint").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    labels = component_labels(fingerprint_links(distinct, max_bits)).withColumnRenamed("id", "fingerprint")
    grouped = distinct.join(labels, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(
    df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """The row with the smallest id of every near-duplicate group, all columns unchanged.

    Rows are told apart by id and text, so different texts may share an id.
    Rows without an id come after all others; of exact copies one stays.
    """
    key, copies = free_name(df.columns, "row_key"), free_name(df.columns, "copies")
    of_id = F.col(f"`{id_col}`")
    keyed = df.withColumn(key, F.struct(of_id.isNull().alias("unnamed"), of_id.alias("id"), F.xxhash64(f"`{text_col}`").alias("text_hash")))
    groups = near_duplicate_groups(keyed, id_col=key, text_col=text_col, shingle_words=shingle_words, max_bits=max_bits)
    chosen = groups.where(F.col(key) == F.col("component_id")).groupBy(key).agg(F.count(F.lit(1)).alias(copies)).checkpoint()
    once = keyed.join(chosen.where(F.col(copies) == 1), key, "left_semi")
    repeated = keyed.join(chosen.where(F.col(copies) > 1), key, "left_semi").dropDuplicates([key])
    return once.unionByName(repeated).select(df.columns)
