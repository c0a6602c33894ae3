"""Exact byte-level BPE encoding in linear time, and decoding, as Spark jobs.

The encoder never replays merges. It walks a pre-token from left to right and
takes the longest vocabulary token at each place, found for all places at once
by an Aho-Corasick automaton. A token may follow another only if merging would
leave that boundary alone, which depends on the two tokens only and is kept in
a pair table. When no token fits, the walk steps back one token and tries a
shorter one; places found to lead nowhere are marked, so each is left once.

Decoding joins the bytes of all tokens in one table and reads each id's bytes
between two offsets.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertwell.llm.byte_bpe import ByteBpe, PieceIds
from alertwell.llm.tables import free_name, share_tokenizer, until_done
from alertwell.llm.words import remember

KNOWN_PAIRS = 1_000_000  # rows of the pair table kept before it starts anew; bounds memory only
DECODED_AT_ONCE = 65_536  # ids decoded in one step; the step's arrays take many times the text's size


class Encoder:
    """Encodes one pre-token at a time."""

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self.rank: dict[tuple[int, int], int] = {}
        self.made_by: dict[int, tuple[int, int, int]] = {}  # token -> rank of its merge, left part, right part
        for rank, (left, right, merged) in enumerate(bpe.merges):
            self.rank.setdefault((left, right), rank)
            self.made_by.setdefault(merged, (rank, left, right))
        self.ids = {token: i for i, token in bpe.tokens.items() if i in self.made_by or len(token) == 1}
        self.trie = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.trie.add_word(token.decode("latin-1"), i)
        self.trie.make_automaton()
        top = max(self.ids.values()) + 1
        self.size, self.shorter = [0] * top, [-1] * top
        for token, i in self.ids.items():
            self.size[i], self.shorter[i] = len(token), self._longest_prefix(token)
        self.fits: dict[int, bool] = {}

    def _longest_prefix(self, token: bytes) -> int:
        """The longest token that is a proper prefix of this one, or -1."""
        return next((self.ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), -1)

    def _boundary_stays(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' text would end with these two tokens.

        Undoes merges from the last to the first on either side of the
        boundary. At each step the pair that touches the boundary must have no
        merge that would have come before the one undone: on the right side an
        equal rank counts as later, since merges of one rank run left to right.
        """
        before = (len(self.bpe.merges), 0)
        while True:
            crossing = self.rank.get((left, right))
            if crossing is not None and (crossing, 1) < before:
                return False
            a, b = self.made_by.get(left), self.made_by.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[0] > b[0]):
                before, left = (a[0], 1), a[2]
            else:
                before, right = (b[0], 2), b[1]

    def _judge(self, left: int, right: int) -> bool:
        """Fills the pair table's row for two tokens, and returns it."""
        if len(self.fits) >= KNOWN_PAIRS:
            self.fits.clear()
        fits = self.fits[left << 32 | right] = self._boundary_stays(left, right)
        return fits

    def encode(self, word: bytes) -> list[int]:
        """Token ids of one pre-token's bytes."""
        whole = self.ids.get(word)
        if whole is not None and self._is_reached(whole):
            return [whole]
        size, shorter, known = self.size, self.shorter, self.fits.get
        length = len(word)
        longest = [-1] * (length + 1)
        for end, i in self.trie.iter(word.decode("latin-1")):
            longest[end + 1 - size[i]] = i  # ends rise, so the longest match comes last
        dead = bytearray(length + 1)
        path: list[int] = []
        at, token = 0, longest[0]
        while at < length:
            while token >= 0:
                if not dead[at + size[token]]:
                    if not path:
                        break
                    fits = known(path[-1] << 32 | token)
                    if fits or (fits is None and self._judge(path[-1], token)):
                        break
                token = shorter[token]
            if token >= 0:
                path.append(token)
                at += size[token]
                token = longest[at]
            else:
                dead[at] = 1
                last = path.pop()
                at -= size[last]
                token = shorter[last]
        return path

    def _is_reached(self, token: int) -> bool:
        """Whether merging this token's own bytes gives the token (each of its parts meets unhindered)."""
        made = self.made_by.get(token)
        return made is None or self._merge_comes_first(made)

    def _merge_comes_first(self, made: tuple[int, int, int]) -> bool:
        _, left, right = made
        before = self.rank.pop((left, right))
        try:
            return self._is_reached(left) and self._is_reached(right) and self._boundary_stays(left, right)
        finally:
            self.rank[left, right] = before

    def encode_word(self, word: str) -> bytes:
        """Ids of a pre-token as little-endian unsigned 32-bit bytes."""
        ids = self.encode(word.encode())
        return struct.pack(f"<{len(ids)}I", *ids)


class Decoder:
    """Text of id sequences, from one array of all token bytes and the offsets of each id in it."""

    def __init__(self, bpe: ByteBpe):
        top = max(bpe.tokens) + 1
        lengths = np.array([len(bpe.tokens.get(i, b"")) for i in range(top)], dtype=np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(lengths)])
        self.table = np.frombuffer(b"".join(bpe.tokens.get(i, b"") for i in range(top)), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the ids, joined; ids outside the vocabulary have none."""
        return b"".join(self._bytes_of(ids[i : i + DECODED_AT_ONCE]) for i in range(0, len(ids), DECODED_AT_ONCE))

    def _bytes_of(self, ids: np.ndarray) -> bytes:
        ids = ids[ids < len(self.offsets) - 1]
        start, size = self.offsets[ids], self.offsets[ids + np.uint32(1)] - self.offsets[ids]
        ends = np.cumsum(size)
        if not len(ids) or not ends[-1]:
            return b""
        places = np.arange(ends[-1]) + np.repeat(start - (ends - size), size)
        return self.table[places].tobytes()


def piece_encoder(tokenizer: str) -> PieceIds:
    """The encoder of a tokenizer file's text; a worker keeps it for the tasks that follow."""

    def make() -> PieceIds:
        bpe = ByteBpe.parse(tokenizer)
        return PieceIds(bpe, Encoder(bpe).encode_word)

    return remember(("encoder", tokenizer), make)


def decoder(tokenizer: str) -> Decoder:
    return remember(("decoder", tokenizer), lambda: Decoder(ByteBpe.parse(tokenizer)))


def encode_texts(
    df: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "token_ids", exact_col: str | None = None
) -> DataFrame:
    """Adds ``ids_col``: the text's token ids as little-endian unsigned 32-bit binary.

    The ids are those of the ``tokenizers`` library without added special
    tokens; special strings inside a text count as their special token. A null
    or empty text has no ids (empty binary). An existing ``ids_col`` is
    replaced; every other column and every row passes through, in one narrow
    job over whole texts. With ``exact_col``, the same worker decodes the ids
    again and that column says whether they give the text back.
    """
    shared = share_tokenizer(df, tokenizer_file)
    added = [T.StructField(ids_col, T.BinaryType())] + ([T.StructField(exact_col, T.BooleanType())] if exact_col else [])
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in {a.name.lower() for a in added}]
    source = free_name(df.columns, "source_text")
    schema = T.StructType([*df.select(*kept).schema.fields, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        table = Decoder(encoder.bpe) if exact_col else None
        for batch in until_done(batches):
            texts = batch.column(batch.num_columns - 1)
            ids = [encoder.encode_text(t.as_py() or "") for t in texts]
            new = [pa.array(ids, pa.binary())]
            if table:
                exact = (table.decode(np.frombuffer(i, dtype="<u4")) == (t.as_py() or "").encode() for i, t in zip(ids, texts))
                new.append(pa.array(exact, pa.bool_()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=schema.names)

    return df.select(*kept, F.col(f"`{text_col}`").alias(source)).mapInArrow(run, schema)


def decode_ids(df: DataFrame, tokenizer_file: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Adds ``text_col``: the text of ``ids_col``; bytes that are not UTF-8 become U+FFFD.

    Null or empty ids give an empty text. An existing ``text_col`` is replaced.
    """
    shared = share_tokenizer(df, tokenizer_file)
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() != text_col.lower()]
    source = free_name(df.columns, "source_ids")
    schema = T.StructType([*df.select(*kept).schema.fields, T.StructField(text_col, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoder(shared.value)
        for batch in until_done(batches):
            texts = [
                table.decode(np.frombuffer(b.as_py() or b"", dtype="<u4")).decode("utf-8", "replace")
                for b in batch.column(batch.num_columns - 1)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return df.select(*kept, F.col(f"`{ids_col}`").alias(source)).mapInArrow(run, schema)
