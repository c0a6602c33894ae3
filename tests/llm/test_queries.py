"""The corpus reports against plain Python over all documents of the small tables, odd rows included."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from alertwell.llm import queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def rows_of(folder: str, table: str, columns: str) -> list[tuple]:
    return duckdb.sql(f"SELECT {columns} FROM '{folder}/{table}.parquet'").fetchall()


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_token_reports_agree_with_the_tokenizers_library(spark, folder):
    library = Tokenizer.from_file(queries.tokenizer_path())
    library.no_truncation()
    library.no_padding()
    coded, counted, filed, start = [], [], [], 0
    docs = rows_of(folder, "documents", "doc_id, text")
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        coded.append((doc_id, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(decoded.encode())))
        counted.append((doc_id, len((text or "").encode()), len(ids), len(ids) > 1024))
        filed.append((doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4").tobytes())))
        start += len(ids) + 1
    assert sorted(map(tuple, queries.bpe_round_trip(spark, folder).collect())) == sorted(coded)
    assert sorted(map(tuple, queries.document_token_counts(spark, folder).collect())) == sorted(counted)
    got = queries.token_file_contents(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, got)) == filed


def test_benchmark_report_agrees_with_a_search_of_every_window(spark, folder):
    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text or ""))

    windows: dict[tuple, set] = {}
    for item, text in rows_of(folder, "benchmark", "item_id, text"):
        found = words(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[i : i + 10]), set()).add(item)
    want = []
    for doc_id, text in rows_of(folder, "documents", "doc_id, text"):
        found, hit, items = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if (window := tuple(found[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    items |= windows[window]
        named = sorted(str(i) for i in items if i is not None)
        want.append((doc_id, len(found), len(hit), len(named), sha(",".join(named).encode()), bool(hit)))
    got = queries.benchmark_contamination(spark, folder).collect()
    assert sorted(tuple(row)[:6] for row in got) == sorted(want)
    assert all(len(row.near_items) >= row.n_items for row in got)  # a whole passage is also a near one


def test_simhash_report_agrees_with_a_comparison_of_all_fingerprints(spark, folder):
    prints = {}
    for doc_id, text in rows_of(folder, "documents", "doc_id, text"):
        words = re.findall("[^\x20\x09-\x0d]+", lower(text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * int(((hashes >> np.uint64(b)) & np.uint64(1)).sum()) > len(hashes))
    label = {d: d for d in prints}
    changed = True
    ids = sorted(prints)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :] if (prints[a] ^ prints[b]).bit_count() <= 4]
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    want = [(d, f"{prints[d]:016x}", label[d]) for d in ids]
    got = queries.simhash_groups(spark, folder).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, got)) == want


def test_vector_report_agrees_with_all_scores(spark, folder):
    rows = rows_of(folder, "embeddings", "vec_id, embedding")
    usable = [(i, np.floor(np.array(v, float) * 64).astype(int)) for i, v in rows if v is not None and None not in v and np.isfinite(np.array(v, float)).all()]
    want = []
    for query, vector in usable:
        if query % 20 == 0:
            scores = sorted((-int(vector @ other), i) for i, other in usable if i != query)
            want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, folder).collect())) == sorted(want)


def test_repeated_passages_report_agrees_with_a_count_of_every_window(spark, folder):
    docs = {d: re.findall("[^\x20\x09-\x0d]+", t or "") for d, t in rows_of(folder, "documents", "doc_id, text")}
    seen = Counter(tuple(words[i : i + 35]) for words in docs.values() for i in range(len(words) - 34))
    want = []
    for doc_id, words in docs.items():
        gone = {i + j for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for j in range(35)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((doc_id, len(words), len(gone), sha(kept.encode())))
    assert sorted(map(tuple, queries.documents_without_repeats(spark, folder).collect())) == sorted(want)
