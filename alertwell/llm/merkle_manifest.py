"""A manifest that proves, row by row, that a dataset is the one it was made for.

Every row's digest is a leaf. The leaves of a group, in order of their ids, are
hashed in runs of 16, the results again, until one digest stands for the group;
the groups' digests are hashed alike into the root of the dataset. A row is
proved by its siblings on the way up: whoever knows the root can recompute it
from the row and them.

Only every third level is stored. Between two stored levels lie subtrees of up
to 4,096 nodes. To extract proofs, a task works out the missing levels of one
subtree from its stored nodes, passes the siblings on and forgets the rest. The
siblings above a run of 16 leaves are the same for all of them and are kept once
for the run. A group may hold any share of the rows: its subtrees are spread
over all tasks, and no task sees more than one subtree's nodes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertwell.llm.tables import prepare_workers
from alertwell.session import new_workspace

RUN = 16
SKIPPED = 3  # levels from one stored level to the next
SUBTREE = RUN**SKIPPED
STEP = T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())])


@dataclass(frozen=True)
class Manifest:
    """Where a manifest is stored, what its rows consist of, and its root (null for a dataset without rows)."""

    folder: str
    id_col: str
    group_col: str
    value_cols: tuple[str, ...]
    levels: int
    top_levels: int
    root: str | None


def row_digest(columns: list[str]) -> Column:
    """SHA-256 over columns in order: ``-`` for null, else the length in bytes, a colon and the value as text."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return _digest(F.concat(*parts))


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i : i + RUN]).encode()).hexdigest() for i in range(0, len(nodes), RUN)]


def interior(nodes: list[str], whole: bool) -> list[list[str]]:
    """The levels of a subtree from its stored nodes up to its top; a ``whole`` tree ends where one node is left."""
    levels = [nodes]
    while len(levels) <= SKIPPED and not (whole and len(levels[-1]) == 1):
        levels.append(parents(levels[-1]))
    return levels


def siblings(level: list[str], at: int) -> dict[str, str]:
    """The other nodes of a node's run, as the text before and after it."""
    start = at - at % RUN
    return {"left": "".join(level[start:at]), "right": "".join(level[at + 1 : start + RUN])}


def _numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Rows with their ``position`` in their ``tree`` and the tree's size ``of``, by sorting over all tasks."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    tree = Window.partitionBy("tree")
    starts = stored.groupBy("tree", "part").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("n")).select(
        "tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("start")).alias("shift"), F.sum("n").over(tree).alias("of")
    )  # one row per part of a tree
    return stored.join(starts, ["tree", "part"]).withColumn("position", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _subtrees(nodes: DataFrame) -> DataFrame:
    """One row per subtree: its stored nodes in order, and the position of its top in the next stored level."""
    top = F.floor(F.col("position") / SUBTREE).alias("top")
    listed = F.array_sort(F.collect_list(F.struct("position", "digest")))
    return nodes.groupBy("tree", "of", top).agg(F.transform(listed, lambda node: node["digest"]).alias("nodes"))


def _next_stored(nodes: DataFrame) -> DataFrame:
    schema = T.StructType([nodes.schema["tree"], *T.StructType().add("position", "long").add("of", "long").add("digest", "string")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = batch.column(1).to_pylist()
            tops = [interior(nodes.as_py(), n <= SUBTREE)[-1][0] for n, nodes in zip(of, batch.column(3))]
            left = [(n + SUBTREE - 1) // SUBTREE for n in of]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(left, pa.int64()), pa.array(tops, pa.string())], names=schema.names)

    return _subtrees(nodes).mapInArrow(run, schema)


def _store_levels(leaves: DataFrame, path: str) -> int:
    """Writes the stored levels above ``leaves`` until every tree has one node; returns their number, leaves included."""
    spark, nodes, number = leaves.sparkSession, leaves, 1
    while nodes.where("of > 1").limit(1).count():
        _next_stored(nodes.select("tree", "position", "of", "digest")).write.parquet(f"{path}-{number}")
        nodes, number = spark.read.parquet(f"{path}-{number}"), number + 1
    return number


def write_manifest(df: DataFrame, *, id_col: str, group_col: str, value_cols: list[str], folder: str | None = None) -> Manifest:
    """Writes the manifest of a dataset to ``folder``, which must not exist (null: a new one in the shared folder).

    A row's digest covers its id, its group and ``value_cols``; other columns
    are not proved. Null is a group like others. Rows that share an id are
    ordered by their digests.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    folder = folder or new_workspace(spark, "manifest") + "/levels"
    covered = [id_col, group_col, *value_cols]
    rows = df.select(F.struct(F.col(f"`{group_col}`").alias("group")).alias("tree"), F.col(f"`{id_col}`").alias("id"), row_digest(covered).alias("digest"))
    _numbered(rows, ["id", "digest"], f"{folder}/sorted").write.parquet(f"{folder}/leaves-0")
    levels = _store_levels(spark.read.parquet(f"{folder}/leaves-0"), f"{folder}/leaves")
    groups = spark.read.parquet(f"{folder}/leaves-{levels - 1}").select(F.struct(F.lit(0).alias("group")).alias("tree"), F.col("tree").alias("id"), "digest")
    _numbered(groups, ["id"], f"{folder}/sorted-groups").write.parquet(f"{folder}/groups-0")
    top_levels = _store_levels(spark.read.parquet(f"{folder}/groups-0"), f"{folder}/groups")
    root = spark.read.parquet(f"{folder}/groups-{top_levels - 1}").first()
    return Manifest(folder, id_col, group_col, tuple(value_cols), levels, top_levels, root and root.digest)


def _runs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """(``tree``, ``run``, ``of``, ``members``, ``path``) for every run of 16 nodes.

    ``above`` has the ``path`` from each subtree's top (``tree``, ``top``) to
    the root: a list of siblings, nearest first.
    """
    schema = T.StructType([nodes.schema["tree"], *T.StructType().add("run", "long").add("of", "long").add("members", T.ArrayType(T.StringType())).add("path", T.ArrayType(STEP))])
    arrow_path = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                of, top, stored, path = (batch.column(i)[row].as_py() for i in range(1, 5))
                levels = interior(stored, of <= SUBTREE)
                members = [stored[i : i + RUN] for i in range(0, len(stored), RUN)]
                paths = []
                for at in range(len(members)):
                    steps = []
                    for level in levels[1:-1]:
                        steps.append(siblings(level, at))
                        at //= RUN
                    paths.append(steps + path)
                tree = batch.column(0).take(pa.array([row] * len(members)))
                first = top * (SUBTREE // RUN)
                columns = [pa.array(range(first, first + len(members)), pa.int64()), pa.array([of] * len(members), pa.int64())]
                yield pa.RecordBatch.from_arrays([tree, *columns, pa.array(members, pa.list_(pa.string())), pa.array(paths, arrow_path)], names=schema.names)

    return _subtrees(nodes).join(above, ["tree", "top"]).select("tree", "of", "top", "nodes", "path").mapInArrow(run, schema)


def _path_from(at: Column) -> Column:
    """The path of the member at ``at`` of a run: its siblings, then what is above the run. A lone node has no siblings' level."""
    own = F.struct(
        F.array_join(F.slice("members", F.lit(1), at), "").alias("left"),
        F.array_join(F.slice("members", at + 2, F.lit(RUN)), "").alias("right"),
    )
    return F.when(F.col("of") == 1, F.col("path")).otherwise(F.concat(F.array(own), F.col("path")))


def _leaf_runs(spark: SparkSession, path: str, levels: int, above: DataFrame) -> DataFrame:
    """Runs of leaves with the path above them, from the highest stored level down; ``above`` has each tree's path."""
    above = above.withColumn("top", F.lit(0).cast("long"))
    for number in range(levels - 2, -1, -1):
        runs = _runs(spark.read.parquet(f"{path}-{number}").select("tree", "position", "of", "digest"), above)
        if number:
            member = runs.select("*", F.posexplode("members").alias("at", "member"))
            above = member.select("tree", (F.col("run") * RUN + F.col("at")).alias("top"), _path_from(F.col("at")).alias("path"))
    if levels == 1:  # every tree is a lone leaf
        runs = spark.read.parquet(f"{path}-0").join(above, "tree").select("tree", F.lit(0).cast("long").alias("run"), "of", F.array("digest").alias("members"), "path")
    return runs


def verify_rows(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Whether each row of ``df`` is as the manifest recorded it, with the proof.

    Returns per row its id and group, ``leaf`` (the recorded digest), ``subroot``
    (its group's), ``root``, ``proof`` (siblings to the ``left`` and ``right`` at
    each level, nearest first), ``folded_root`` (recomputed from the row as it
    is now and the proof) and ``verified``. A row whose id and group are not
    recorded has no leaf and is not verified. If several recorded rows share
    them, a row is compared with the equal one, else with the first.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    read = lambda name: spark.read.parquet(f"{manifest.folder}/{name}")
    none = F.array().cast(T.ArrayType(STEP))
    root_path = read("groups-0").select("tree").distinct().withColumn("path", none)
    group_runs = _leaf_runs(spark, f"{manifest.folder}/groups", manifest.top_levels, root_path)
    at = F.col("position") % RUN
    run = F.floor(F.col("position") / RUN).alias("run")
    groups = read("groups-0").select(F.col("id").alias("group_tree"), "tree", "position", run, F.col("digest").alias("subroot"))
    group_paths = groups.join(group_runs, ["tree", "run"]).select(F.col("group_tree").alias("tree"), "subroot", _path_from(at.cast("int")).alias("path"))
    leaf_runs = _leaf_runs(spark, f"{manifest.folder}/leaves", manifest.levels, group_paths.drop("subroot"))

    key = F.struct(F.struct(F.col(f"`{manifest.group_col}`").alias("group")).alias("tree"), F.col(f"`{manifest.id_col}`").alias("id"))
    seen = df.select(key.alias("key"), row_digest([manifest.id_col, manifest.group_col, *manifest.value_cols]).alias("now"))
    recorded = read("leaves-0").select(F.struct("tree", "id").alias("key"), "position", "digest")
    first = recorded.groupBy("key").agg(F.min(F.struct("position", "digest")).alias("first"), F.count(F.lit(1)).alias("n"))
    equal = recorded.join(first.where("n > 1"), "key", "left_semi").groupBy("key", F.col("digest").alias("now")).agg(F.min("position").alias("equal"))
    found = seen.join(first, "key", "left").join(equal, ["key", "now"], "left").select(
        "key", "now", F.col("key.tree").alias("tree"), F.coalesce("equal", "first.position").alias("position"),
        F.when(F.col("equal").isNotNull(), F.col("now")).otherwise(F.col("first.digest")).alias("leaf"),
    )
    proved = found.select("*", run).join(leaf_runs, ["tree", "run"], "left").join(group_paths.select("tree", "subroot"), "tree", "left")
    with_proof = proved.select(
        F.col("key.id").alias(manifest.id_col), F.col("key.tree.group").alias(manifest.group_col), "leaf", "subroot",
        F.lit(manifest.root).cast("string").alias("root"), _path_from(at.cast("int")).alias("proof"), "now",
    )
    folded = F.aggregate("proof", F.col("now"), lambda node, step: _digest(F.concat(step["left"], node, step["right"])))
    return with_proof.withColumn("folded_root", folded).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("now")
