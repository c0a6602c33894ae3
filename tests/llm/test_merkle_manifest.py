"""Manifests against trees that a few lines of plain Python build, over made-up rows."""

from __future__ import annotations

from hashlib import sha256

from alertwell.llm.merkle_manifest import verify_rows, write_manifest
from alertwell.llm.queries import verified_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    texts = [None if v is None else str(v) for v in row]
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def fold(nodes):
    """The top of a tree, and every leaf's siblings from its own level up."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 16 * 16
            paths[i].append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 16])))
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return nodes[0], paths


def plain_manifest(rows):
    """doc_id -> (leaf, subroot, root, proof) for rows with distinct ids."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        mine = sorted(r for r in rows if r[1] == source)
        leaves = [leaf_of(r) for r in mine]
        trees[source] = mine, leaves, *fold(leaves)
    root, above = fold([trees[s][2] for s in sources])
    return {
        row[0]: (leaf, subroot, root, path + above[i])
        for i, s in enumerate(sources)
        for mine, leaves, subroot, paths in [trees[s]]
        for row, leaf, path in zip(mine, leaves, paths)
    }


def rows_of(sizes):
    rows, doc_id = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            doc_id += 7
            rows.append((doc_id % 100_003, source, None if doc_id % 3 else "en", doc_id, None if doc_id % 11 == 0 else f"Text É {doc_id}"))
    return rows


def test_proofs_equal_the_plain_tree_and_tampering_shows(spark):
    sizes = {None: 17, "hot": 4500, "": 1, "é": 16, "z": 300} | {f"s{i}": 2 for i in range(20)}
    rows = rows_of(sizes)
    want = plain_manifest(rows)
    recorded = spark.createDataFrame(rows, SCHEMA).repartition(5)
    received = [r[:4] + (r[4] and r[4].lower(),) if r[0] % 5 == 0 else r for r in rows]
    got = verified_documents(recorded, spark.createDataFrame(received, SCHEMA)).collect()
    assert len(got) == len(rows)
    now = {r[0]: r for r in received}
    for r in got:
        leaf, subroot, root, proof = want[r.doc_id]
        node = leaf_of(now[r.doc_id])
        for left, right in proof:
            node = digest(left, node, right)
        assert (r.leaf, r.subroot, r.root, r.folded_root) == (leaf, subroot, root, node)
        assert r.proof_sha256 == digest(*(left + right for left, right in proof))
        assert r.verified == (leaf_of(now[r.doc_id]) == leaf)


def test_repeated_unknown_and_null_rows(spark):
    schema = "id long, tree string, digest string, position long"
    rows = [(1, "a", "x", 5), (1, "a", "x", 5), (1, "a", "y", 5), (None, None, None, None), (2, "a", "", None)]
    names = {"id_col": "id", "group_col": "tree", "value_cols": ["digest"]}
    manifest = write_manifest(spark.createDataFrame(rows, schema), **names)
    received = [(1, "a", "y", 0), (1, "a", "x", 0), (1, "a", "new", 0), (None, None, None, 0), (2, None, "", 0), (9, "a", "x", 0), (3, "other", "x", 0)]
    got = verify_rows(spark.createDataFrame(received, schema), manifest).collect()
    assert len(got) == len(received)
    ok = sorted(((r.id, r.tree) for r in got if r.verified), key=str)
    assert ok == sorted([(1, "a"), (1, "a"), (None, None)], key=str)
    assert all((r.leaf is None) == ((r.id, r.tree) in {(2, None), (9, "a"), (3, "other")}) for r in got)


def test_empty_tables_and_a_single_row(spark):
    one = spark.createDataFrame([(1, "s", None, 3, "abc")], SCHEMA)
    (row,) = verified_documents(one, one).collect()
    assert row.verified and row.leaf == row.subroot == row.root == leaf_of((1, "s", None, 3, "abc")) and row.proof_sha256 == digest("")
    assert verified_documents(one, one.limit(0)).collect() == []
    (row,) = verified_documents(one.limit(0), one).collect()
    assert not row.verified and row.root is None and row.leaf is None
