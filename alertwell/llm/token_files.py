"""Token ids of a corpus in compact binary files, written and read by Spark tasks.

Documents are dealt over tasks in ranges of ``doc_id``, and every task writes
one file. A file holds blocks of 512 ids. Each block stores its smallest id and
the differences to it, packed at the bit width that fits nine tenths of them;
the rest go to an exception list after the packed bits. An index at the end has
where every block starts, and the id and length of every document, so a reader
can fetch any range of ids without reading what lies before it.

    magic | blocks | document ids, lengths, block offsets | their counts | magic
    block: smallest id u32, bit width u8, exceptions u16, packed bits,
           exception places u16 each, exception differences u32 each
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from alertwell.llm.byte_bpe import ByteBpe, PieceIds, byte_letters
from alertwell.llm.tables import share_tokenizer
from alertwell.llm.words import remember
from alertwell.session import new_workspace
from alertwell.sources.files import full_address, open_storage

MAGIC = b"IDBLOCK1"
BLOCK = 512
FITTING = 0.9  # share of a block's differences that its bit width must fit
CHUNK = 512 * BLOCK  # ids held in memory while writing or reading
BLOCK_HEAD = struct.Struct("<IBH")
COUNTS = struct.Struct("<QQ")
NO_ID = -(2**63)  # stands for a null document id


def _bits(values: np.ndarray) -> np.ndarray:
    """The 32 bits of each value, lowest first, along a new last axis."""
    octets = np.ascontiguousarray(values, dtype="<u4").view(np.uint8)
    return np.unpackbits(octets, bitorder="little").reshape(*values.shape, 32)


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks of 512 ids each; the last one is filled up with its smallest id."""
    if short := -len(ids) % BLOCK:
        ids = np.concatenate([ids, np.full(short, ids[len(ids) - len(ids) % BLOCK :].min(), dtype=ids.dtype)])
    rows = ids.reshape(-1, BLOCK).astype(np.uint32)
    low = rows.min(axis=1)
    rest = rows - low[:, None]
    fitting = int(BLOCK * FITTING)
    widths = np.frexp(np.partition(rest, fitting, axis=1)[:, fitting].astype(np.float64))[1]
    out: list[bytes] = [b""] * len(rows)
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        packed = np.packbits(_bits(rest[at])[..., :width].reshape(len(at), -1), axis=1, bitorder="little")
        large = rest[at].astype(np.uint64) >> np.uint64(width) != 0
        for k, row in enumerate(at):
            places = np.flatnonzero(large[k])
            head = BLOCK_HEAD.pack(low[row], width, len(places))
            out[row] = head + packed[k].tobytes() + places.astype("<u2").tobytes() + rest[row, places].astype("<u4").tobytes()
    return out


def unpack_blocks(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at ``offsets`` of ``data``."""
    heads = [BLOCK_HEAD.unpack_from(data, o) for o in offsets.tolist()]
    low = np.array([h[0] for h in heads], dtype=np.uint32)
    widths = np.array([h[1] for h in heads])
    octets = np.frombuffer(data, dtype=np.uint8)
    rows = np.empty((len(heads), BLOCK), dtype=np.uint32)
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        size = BLOCK * int(width) // 8
        bits = np.zeros((len(at), BLOCK, 32), dtype=np.uint8)
        packed = octets[(offsets[at] + BLOCK_HEAD.size)[:, None] + np.arange(size)]
        bits[..., :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(at), BLOCK, width)
        rows[at] = np.packbits(bits.reshape(len(at), -1), axis=1, bitorder="little").view("<u4")
    for row, (_, width, large) in enumerate(heads):
        if large:
            start = int(offsets[row]) + BLOCK_HEAD.size + BLOCK * width // 8
            places = np.frombuffer(data, "<u2", large, start)
            rows[row, places] = np.frombuffer(data, "<u4", large, start + 2 * large)
    return (rows + low[:, None]).reshape(-1)


def write_ids(sink: BinaryIO, documents: Iterable[tuple[int | None, bytes]]) -> int:
    """Writes documents, given as id and little-endian 32-bit token ids, to one file; returns the number of tokens."""
    doc_ids, lengths, offsets = [], [], [len(MAGIC)]
    waiting: list[bytes] = []
    held = 0

    def put(ids: np.ndarray) -> None:
        blocks = pack_blocks(ids)
        offsets.extend((offsets[-1] + np.cumsum([len(b) for b in blocks])).tolist())
        sink.write(b"".join(blocks))

    sink.write(MAGIC)
    for doc_id, ids in documents:
        doc_ids.append(NO_ID if doc_id is None else doc_id)
        lengths.append(len(ids) // 4)
        waiting.append(ids)
        held += lengths[-1]
        if held >= CHUNK:
            flat = np.frombuffer(b"".join(waiting), "<u4")
            whole = held - held % BLOCK
            for start in range(0, whole, CHUNK):
                put(flat[start : min(start + CHUNK, whole)])
            waiting, held = [flat[whole:].tobytes()], held - whole
    if held:
        put(np.frombuffer(b"".join(waiting), "<u4"))
    for index in (doc_ids, lengths, offsets):
        sink.write(np.array(index, dtype="<i8").tobytes())
    sink.write(COUNTS.pack(len(doc_ids), len(offsets)) + MAGIC)
    return sum(lengths)


class IdFile:
    """A file of token ids, opened for reading at any place."""

    def __init__(self, source: BinaryIO):
        self.source = source
        tail = COUNTS.size + len(MAGIC)
        size = source.seek(0, 2)
        source.seek(size - tail)
        foot = source.read(tail)
        if foot[COUNTS.size :] != MAGIC:
            raise ValueError("not a complete file of token ids")
        documents, blocks = COUNTS.unpack_from(foot)
        source.seek(size - tail - 8 * (2 * documents + blocks))
        index = np.frombuffer(source.read(8 * (2 * documents + blocks)), "<i8")
        self.doc_ids = index[:documents]
        self.ends = np.cumsum(index[documents : 2 * documents])
        self.offsets = index[2 * documents :]

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, counted over all its documents."""
        if start >= stop:
            return np.empty(0, dtype=np.uint32)
        first, last = start // BLOCK, -(-stop // BLOCK)
        begin = int(self.offsets[first])
        self.source.seek(begin)
        data = self.source.read(int(self.offsets[last]) - begin)
        return unpack_blocks(data, self.offsets[first:last] - begin)[start - first * BLOCK : stop - first * BLOCK]

    def checksums(self) -> list[int]:
        """Of each document, the CRC-32 of its ids as little-endian unsigned 32-bit integers."""
        out, held, at = [], np.empty(0, dtype=np.uint32), 0
        total = int(self.ends[-1]) if len(self.ends) else 0
        start, crc = 0, 0
        for end in self.ends.tolist():
            while start < end:
                if start >= at + len(held):
                    at, held = start, self.read(start, min(start + CHUNK, total))
                stop = min(end, at + len(held))
                crc = zlib.crc32(held[start - at : stop - at].astype("<u4").tobytes(), crc)
                start = stop
            out.append(crc)
            crc = 0
        return out


def library_encoder(tokenizer: str) -> PieceIds:
    """Ids by the ``tokenizers`` library, asked once for each pre-token; a worker keeps it for later tasks."""

    def make() -> PieceIds:
        model = Tokenizer.from_str(tokenizer).model
        letters = {byte: letter for letter, byte in byte_letters().items()}

        def encode_word(word: str) -> bytes:
            ids = [t.id for t in model.tokenize(word.encode().decode("latin-1").translate(letters))]
            return struct.pack(f"<{len(ids)}I", *ids)

        return PieceIds(ByteBpe.parse(tokenizer), encode_word)

    return remember(("library", tokenizer), make)


def write_token_files(
    df: DataFrame, tokenizer_file: str, folder: str | None = None, *, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Writes every text's token ids to files in ascending ``id_col`` order and returns their list.

    ``end_id`` follows each text's ids; a null or empty text is that id alone.
    Null ids come first, and rows that share an id are ordered by a hash of the
    text. The list has a row per file: ``path``, ``start`` (tokens in all files
    before it) and ``n_tokens``. It is stored next to the files; a file of a
    task that was repeated is in the folder but not in the list. ``folder``
    defaults to a new one in the shared checkpoint folder.
    """
    spark = df.sparkSession
    shared = share_tokenizer(df, tokenizer_file)
    folder = full_address(spark, folder or new_workspace(spark, "token_ids"))
    end = end_id.to_bytes(4, "little")
    rows = df.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(shared.value)
        documents = (
            (doc_id, encoder.encode_text(text or "") + end)
            for batch in batches
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        )
        first = next(documents, None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        storage, path = open_storage(f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.ids")
        storage.create_dir(path.rpartition("/")[0], recursive=True)
        with storage.open_output_stream(path) as sink:
            n_tokens = write_ids(sink, (d for some in ([first], documents) for d in some))
        names = {"part": [part], "path": [f"{folder}/{path.rpartition('/')[2]}"], "n_tokens": [n_tokens]}
        yield pa.RecordBatch.from_pydict(names, pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_tokens", pa.int64())]))

    written = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "part int, path string, n_tokens long")
    written.write.parquet(f"{folder}/list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return spark.read.parquet(f"{folder}/list").select(
        "path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens"
    )


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the tokens of all documents before it, over all files.
    """
    spark = files.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                storage, path = open_storage(row["path"])
                with storage.open_input_file(path) as source:
                    file = IdFile(source)
                    starts = np.concatenate([[0], file.ends[:-1]]).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(file.doc_ids, pa.int64(), mask=file.doc_ids == NO_ID),
                            pa.array(starts + row["start"], pa.int64()),
                            pa.array(file.ends - starts, pa.int64()),
                            pa.array(file.checksums(), pa.int64()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    return files.repartition(max(1, files.count())).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
