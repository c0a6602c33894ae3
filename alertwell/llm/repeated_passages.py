"""Long passages that stand in a corpus more than once, and texts without them.

Every run of ``length`` words is an edge of a De Bruijn graph; an edge that
occurs twice is a repeated passage. Texts have as many edges as words, so runs
of neighbouring edges are handled together. An edge belongs to the least hash
among its short word groups, its anchor, which depends on its words alone;
neighbouring edges with one anchor form a stretch, about one for 14 words.

* Stretches that occur twice are repeated as a whole. Where all occurrences of
  one are followed by the same other, the path does not branch and both are
  joined, so that a copied chapter becomes one path and one span per document.
* Where paths branch, stretches share an anchor but not all edges. Only there
  the edges are compared one by one, with words read again from the texts that
  the stretches' coordinates name.

Stretches and edges are told apart by 128-bit digests of their words. Texts are
known by a digest too, so that copies of a text need no ids and share their
spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertwell.llm.chains import chain_ends
from alertwell.llm.tables import free_name, prepare_workers
from alertwell.llm.words import WordCodes, remember
from alertwell.session import new_workspace

WORDS_AT_ONCE = 500_000  # words of several texts that a task handles as one array
SENT_TEXTS = 500_000  # texts whose spans are sent to every executor; beyond, the texts are shuffled to them
SENT_SPANS = 5_000_000  # the same for the spans, of 16 to 24 bytes each
FREQUENT = 1_000  # an anchor is frequent if it has more than one in so many rows
STRETCHES = "t1 long, t2 long, first int, edges int, anchor long, s1 long, s2 long, next1 long, next2 long"
EDGES = "t1 long, t2 long, start int, e1 long, e2 long, copies long"


def text_key(text: Column) -> list[Column]:
    """Two longs that stand for a text."""
    return [F.xxhash64(text).alias("t1"), F.xxhash64(F.lit(1), text).alias("t2")]


def _digests(joined: bytes, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """128-bit digests, as two longs each, of slices of ``joined``."""
    digest = xxhash.xxh3_128_digest
    found = b"".join([digest(joined[a:b]) for a, b in zip(begins.tolist(), ends.tolist())])
    return np.frombuffer(found, dtype="<i8").reshape(-1, 2)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` neighbouring values, the position of the first least one."""
    at, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = at[:-step], at[step:]
        at = np.where(values[left] <= values[right], left, right)
        covered += step
    return at


def stretches(words: list[bytes], text_of: np.ndarray, length: int, codes: WordCodes) -> tuple[np.ndarray, ...]:
    """The stretches of several texts' words, given with the number of each word's text.

    Returns, per stretch, its first word, its number of edges, its anchor's
    hash and its digest. Texts of fewer than ``length`` words have none.
    """
    if len(words) < length:
        none = np.empty(0, dtype=np.int64)
        return none, none, none, np.empty((0, 2), dtype=np.int64)
    groups, size = codes.of(words), 1
    while size * 4 <= length // 2:  # groups of a quarter of the length or less
        groups = (groups[:-size] * np.uint64(0x9E3779B97F4A7C15) + groups[size:]) * np.uint64(0xD6E8FEB86659FD93)
        groups, size = groups ^ (groups >> np.uint64(32)), size * 2
    anchor = _least(groups, length - size + 1)
    inside = text_of[: len(anchor)] == text_of[length - 1 :]
    anchor = np.where(inside, anchor, -1)
    opens = np.flatnonzero(np.diff(anchor, prepend=-2))
    edges = np.diff(opens, append=len(anchor))
    opens, edges = opens[inside[opens]], edges[inside[opens]]
    begin = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    digests = _digests(b" ".join(words), begin[opens], begin[opens + edges + length - 1] - 1)
    return opens, edges, groups[anchor[opens]].view(np.int64), digests


def _stretch_rows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [part.split()[0] for part in STRETCHES.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = remember("passage words", lambda: WordCodes(lambda word: xxhash.xxh64_intdigest(word)))
        for batch in batches:
            keys = np.array([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            words: list[bytes] = []
            sizes: list[int] = []
            first_text = 0
            for number, text in enumerate(batch.column(2), 1):
                found = (text.as_py() or "").encode().split()
                words += found
                sizes.append(len(found))
                if len(words) < WORDS_AT_ONCE and number < batch.num_rows:
                    continue
                text_of = np.repeat(np.arange(len(sizes)), sizes)
                opens, edges, anchors, digests = stretches(words, text_of, length, codes)
                mine = text_of[opens]
                follows = np.append((mine[1:] == mine[:-1]), False) if len(mine) else np.empty(0, dtype=bool)
                after = [pa.array(np.roll(column, -1), mask=~follows) for column in digests.T]
                first = opens - np.cumsum([0, *sizes])[mine]
                text_keys = keys[:, first_text + mine]
                columns = [*text_keys, first.astype(np.int32), edges.astype(np.int32), anchors, *digests.T]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *after], names=names)
                words, sizes, first_text = [], [], number

    return run


def _edge_rows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Single edges of chosen stretches: their digests, from the words of the text."""
    names = [part.split()[0] for part in EDGES.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t1, t2, text, chosen in zip(*(column.to_pylist() for column in batch.columns)):
                words = text.encode().split()
                begin = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
                starts = np.concatenate([np.arange(s["first"], s["end"]) for s in chosen])
                copies = np.repeat([s["copies"] for s in chosen], [s["end"] - s["first"] for s in chosen])
                digests = _digests(b" ".join(words), begin[starts], begin[starts + length] - 1)
                columns = [np.full(len(starts), t1), np.full(len(starts), t2), starts.astype(np.int32), *digests.T, copies]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=names)

    return run


def _ranges(rows: DataFrame, name: str) -> DataFrame:
    """(``t1``, ``t2``, ``name``): the ranges (``first``, ``end``, ``copies``) of each text, merged where equal ones meet."""
    kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("copies", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, end, copies = (np.asarray(column) for column in batch.column(2).flatten().flatten())
            text_of = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths())
            order = np.lexsort((first, copies, text_of))
            first, end, copies, text_of = first[order], end[order], copies[order], text_of[order]
            apart = np.append(True, (np.diff(text_of) != 0) | (np.diff(copies) != 0))[: len(first)]
            own = np.cumsum(apart) << 32  # keeps ranges of different texts and copies away from each other
            reached = np.maximum.accumulate(own + end)
            opens = np.flatnonzero(np.append(True, (own + first)[1:] > reached[:-1])[: len(first)])
            closes = np.append(opens[1:], len(first)) - 1
            columns = [first[opens], (reached - own)[closes[: len(opens)]].astype(np.int32), copies[opens]]
            ranges = pa.StructArray.from_arrays([*map(pa.array, columns)], fields=list(kind.value_type))
            offsets = np.searchsorted(text_of[opens], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.ListArray.from_arrays(offsets, ranges)], names=["t1", "t2", name])

    listed = rows.groupBy("t1", "t2").agg(F.collect_list(F.struct("first", "end", "copies")).alias(name))
    return listed.mapInArrow(run, f"t1 long, t2 long, {name} array<struct<first:int,end:int,copies:long>>")


def _to_texts(found: DataFrame, spans: str) -> DataFrame:
    """One row per text key, as the side of a join: few rows go to the texts, many meet them in a shuffle."""
    size = found.agg(F.count(F.lit(1)).alias("texts"), F.coalesce(F.sum(F.size(spans)), F.lit(0)).alias("spans")).first()
    return F.broadcast(found) if size.texts <= SENT_TEXTS and size.spans <= SENT_SPANS else found


def _with_anchor(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Rows whose anchor is among ``anchors`` (``anchor``, ``n`` rows).

    Frequent anchors, of which there are at most ``FREQUENT``, are sent to the
    rows; so no task receives all the rows of one.
    """
    least = (anchors.agg(F.sum("n")).first()[0] or 0) // FREQUENT
    frequent, others = (F.broadcast(anchors.where(F.col("n") > least)), anchors.where(F.col("n") <= least))
    rest = rows.join(frequent, "anchor", "left_anti").join(others, "anchor", "left_semi")
    return rows.join(frequent, "anchor", "left_semi").unionByName(rest)


def _saved(df: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder and read back."""
    return _stored(df, new_workspace(df.sparkSession, name) + "/rows")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _removed(spark: SparkSession, path: str) -> None:
    """Deletes rows that this job stored and no later step reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _path_spans(common: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """Spans of words on paths of repeated stretches, one per pass of a text over a path."""
    repeated = kinds.where("copies > 1").select(F.struct("s1", "s2").alias("id"), "copies", "edges", F.when(F.col("one_next"), F.struct(F.col("next1").alias("s1"), F.col("next2").alias("s2"))).alias("next"))
    after = repeated.select(F.col("id").alias("next"), F.col("copies").alias("next_copies"))
    # All copies go on to the same stretch, and it has no others: the path does not branch between the two.
    links = repeated.join(after, "next").where("copies = next_copies").select("id", "next", F.col("edges").alias("step"))
    paths = repeated.select("id").join(chain_ends(links), "id", "left").select(
        F.col("id.s1").alias("s1"), F.col("id.s2").alias("s2"), F.coalesce("last", "id").alias("path"), F.coalesce("distance", F.lit(0)).alias("to_end")
    )
    passes = common.join(paths, ["s1", "s2"]).groupBy("t1", "t2", "path", F.col("first") + F.col("to_end"))
    end = F.col("first") + F.col("edges") + (length - 1)
    return passes.agg(F.min("first").alias("first"), F.max(end).alias("end")).select("t1", "t2", "first", "end")


def _branch_spans(texts: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """Spans of repeated edges in stretches that occur once but share their anchor with others."""
    shared = _saved(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("copies").alias("least")).where("n > 1 AND least = 1"), "shared_anchors")
    compared = _ranges(_with_anchor(kinds, shared).select("t1", "t2", "first", (F.col("first") + F.col("edges")).alias("end"), "copies"), "chosen")
    read = texts.join(_to_texts(_saved(compared, "branching_stretches"), "chosen"), ["t1", "t2"]).select("t1", "t2", "text", "chosen")
    edges = _saved(read.mapInArrow(_edge_rows(length), EDGES).groupBy("t1", "t2", "start", "e1", "e2").agg(F.max("copies").alias("copies")), "branching_edges")
    again = edges.groupBy("e1", "e2").agg(F.sum("copies").alias("total")).where("total > 1")
    found = edges.where("copies = 1").join(again, ["e1", "e2"], "left_semi")
    return found.select("t1", "t2", F.col("start").alias("first"), (F.col("start") + length).alias("end"))


def repeated_spans(df: DataFrame, length: int, text_col: str = "text") -> DataFrame:
    """(``t1``, ``t2``, ``spans``): the repeated words of each text that has any, as ranges of word numbers.

    Texts are named by ``text_key``. A range runs from its ``first`` word to
    before its ``end``. Copies of a text have one row.
    """
    prepare_workers(df.sparkSession)
    text = F.col(f"`{text_col}`")
    texts = df.where(text.isNotNull()).select(*text_key(text), text.alias("text"))
    every_path = new_workspace(df.sparkSession, "stretches") + "/rows"  # about as large as the texts
    every = _stored(texts.mapInArrow(_stretch_rows(length), STRETCHES), every_path)
    anchors = _saved(every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "anchors")
    common = _saved(_with_anchor(every, anchors), "common_stretches")
    _removed(df.sparkSession, every_path)
    one_next = (F.count("next1") == F.count(F.lit(1))) & (F.min("next1") == F.max("next1")) & (F.min("next2") == F.max("next2"))
    some = [F.first(c).alias(c) for c in ("t1", "t2", "first", "edges", "anchor", "next1", "next2")]
    kinds = _saved(common.groupBy("s1", "s2").agg(F.count(F.lit(1)).alias("copies"), one_next.alias("one_next"), *some), "stretch_kinds")
    spans = _path_spans(common, kinds, length).unionByName(_branch_spans(texts, kinds, length))
    return _saved(_ranges(spans.withColumn("copies", F.lit(0).cast("long")), "spans"), "repeated_spans")


def drop_repeated_passages(df: DataFrame, length: int, text_col: str = "text") -> DataFrame:
    """Every row with ``kept_text``, its text without the words of any passage that also starts elsewhere.

    A passage is a run of ``length`` words of one text, which end at ASCII
    white space; elsewhere is any other place in any text, and all copies lose
    the passage. Adds ``n_words`` and ``n_removed`` too, replacing columns of
    these names. Kept words are joined by one space. A null or empty text has no
    words and an empty ``kept_text``; repeated rows are copies of each other.
    """
    spans = repeated_spans(df, length, text_col)
    added = ["kept_text", "n_words", "n_removed"]
    kept = [c for c in df.columns if c.lower() not in added]
    names = {c: free_name(df.columns, c) for c in ("t1", "t2", "spans", "passage_text")}
    t1, t2 = (key.alias(names[c]) for key, c in zip(text_key(F.col(f"`{text_col}`")), ("t1", "t2")))
    found = spans.select(*[F.col(c).alias(names[c]) for c in spans.columns])
    rows = df.select("*", t1, t2).join(_to_texts(found, names["spans"]), [names["t1"], names["t2"]], "left")
    asked = rows.select(*[F.col(f"`{c}`") for c in kept], F.col(names["spans"]), F.col(f"`{text_col}`").alias(names["passage_text"]))
    types = [T.StringType(), T.LongType(), T.LongType()]
    schema = T.StructType([*asked.schema.fields[: len(kept)], *map(T.StructField, added, types)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for spans_of, text in zip(batch.column(len(kept)).to_pylist(), batch.column(len(kept) + 1)):
                words = (text.as_py() or "").encode().split()
                covered = np.zeros(len(words) + 1, dtype=np.int64)
                for span in spans_of or []:
                    covered[span["first"]] += 1
                    covered[span["end"]] -= 1
                stays = np.cumsum(covered)[:-1] == 0
                left = [word for word, stay in zip(words, stays.tolist()) if stay] if spans_of else words
                results.append((b" ".join(left).decode(), len(words), len(words) - len(left)))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*results), (pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *columns], names=schema.names)

    return asked.mapInArrow(run, schema)
