"""Token files: exact round trips of made-up ids and texts."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from alertwell.llm.token_files import BLOCK, CHUNK, IdFile, read_token_files, write_ids, write_token_files

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_ids_round_trip_with_outliers_and_long_documents():
    rng = np.random.default_rng(4)
    sizes = [0, 1, BLOCK - 1, BLOCK, 7, 2 * CHUNK + 13, 0, 300]
    documents = [(None if i == 4 else i, rng.geometric(0.01, n).astype("<u4")) for i, n in enumerate(sizes)]
    documents[5][1][::97] = 2**32 - 1
    sink = io.BytesIO()
    total = write_ids(sink, ((i, ids.tobytes()) for i, ids in documents))
    everything = np.concatenate([ids for _, ids in documents])
    file = IdFile(sink)
    assert total == len(everything) and file.ends.tolist() == np.cumsum(sizes).tolist()
    assert np.array_equal(file.read(0, total), everything)
    assert np.array_equal(file.read(511, 1026), everything[511:1026])
    assert file.checksums() == [zlib.crc32(ids.tobytes()) for _, ids in documents]
    assert len(sink.getvalue()) < everything.nbytes


def test_texts_in_order_of_their_ids(spark, scratch):
    library = Tokenizer.from_file(FILE)
    texts = {i: f"text {i} <|endoftext|>\n\n é" * (i % 7) for i in range(200)} | {500: None}
    df = spark.createDataFrame([(t, i, "x") for i, t in texts.items()], "text string, doc_id int, path string")
    got = read_token_files(write_token_files(df.repartition(5), FILE, scratch + "/ids", end_id=2)).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text) in zip(got, sorted(texts.items()), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_null_and_repeated_ids_and_no_rows(spark):
    df = spark.createDataFrame([(None, "a"), (3, "b"), (3, "b")], "doc_id long, text string")
    got = [tuple(r)[:3] for r in read_token_files(write_token_files(df, FILE, end_id=2)).orderBy("start").collect()]
    assert got == [(None, 0, 2), (3, 2, 2), (3, 4, 2)]
    assert read_token_files(write_token_files(df.limit(0), FILE, end_id=2)).collect() == []
