"""Counting BPE tokens of many texts at once, without producing the ids.

All pre-tokens of a batch that were not seen before lie in one flat array of
symbols. In every round each sequence finds its lowest-ranked pair and merges
all places where it stands, all sequences in the same array operations, until
no pair has a merge. What counts is how many symbols are left.

In very long pre-tokens a pair need not wait for lower ranks far away: no token
reaches further than the longest, so that each stretch merges by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertwell.llm.byte_bpe import KNOWN_PIECES, ByteBpe
from alertwell.llm.tables import free_name, share_tokenizer
from alertwell.llm.words import remember

NO_MERGE = np.iinfo(np.int64).max
LONG = 2_000  # letters beyond which a pre-token is merged by itself, stretch by stretch


def least_within(values: np.ndarray, reach: int) -> np.ndarray:
    """For every value, the least one at most ``reach`` places away."""
    least, covered = values, 1  # of the next ``covered`` values
    while covered < 2 * reach + 1:
        step = min(covered, 2 * reach + 1 - covered)
        ahead = np.full_like(least, NO_MERGE)
        ahead[: max(0, len(least) - step)] = least[step:]
        least, covered = np.minimum(least, ahead), covered + step
    # The window of the first values starts before them.
    before = np.minimum.accumulate(values)[np.minimum(np.arange(reach) + reach, len(values) - 1)]
    return np.append(before, least)[: len(values)]


class Counter:
    """Token counts of texts under one tokenizer."""

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self.width = max(bpe.tokens) + 1
        pairs = np.array([(a * self.width + b, rank, merged) for rank, (a, b, merged) in enumerate(bpe.merges)], dtype=np.int64)
        pairs = pairs.reshape(-1, 3)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        self.keys, self.ranks, self.merged = pairs[:, 0].copy(), pairs[:, 1].copy(), pairs[:, 2].copy()
        one_byte = {token[0]: i for i, token in bpe.tokens.items() if len(token) == 1}
        self.symbols = np.array([one_byte.get(b, 0) for b in range(256)], dtype=np.int64)
        self.reach = 2 * max((len(bpe.tokens[merged]) for _, _, merged in bpe.merges), default=1)  # pairs that can meet in a token
        self.words: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def merged_lengths(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each pre-token, given as bytes."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        left = sizes.copy()
        flat = self.symbols[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        while len(flat) > 1:
            keys = flat[:-1] * self.width + flat[1:]
            slot = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = (self.keys[slot] == keys) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(found, self.ranks[slot], NO_MERGE), NO_MERGE)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(flat))))
            place = np.arange(len(flat))
            chosen = (rank == lowest) & (lowest != NO_MERGE)
            # In a run of one symbol the pairs overlap: every second one merges, from the left.
            run = np.maximum.accumulate(np.where(chosen & ~np.append(False, chosen[:-1]), place, 0))
            chosen &= (place - run) % 2 == 0
            at = np.flatnonzero(chosen)
            flat[at] = self.merged[slot[at]]
            stays = lowest != NO_MERGE  # sequences without a merge are done
            stays[at + 1] = False
            left -= np.bincount(owner[at], minlength=len(words))
            flat, owner = flat[stays], owner[stays]
        return left

    def long_length(self, word: bytes) -> int:
        """Number of tokens of one pre-token of any length."""
        flat = self.symbols[np.frombuffer(word, dtype=np.uint8)]
        while len(flat) > 1:
            keys = flat[:-1] * self.width + flat[1:]
            slot = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            rank = np.where(self.keys[slot] == keys, self.ranks[slot], NO_MERGE)
            lowest = (rank != NO_MERGE) & (rank == least_within(rank, self.reach))
            # Equal pairs side by side merge from the left, so a row of them waits until its start is certain.
            place = np.arange(len(rank))
            row = np.maximum.accumulate(np.where(np.append(True, rank[1:] != rank[:-1]), place, 0))
            at = np.flatnonzero(lowest & lowest[row] & ((place - row) % 2 == 0))
            if not len(at):
                break
            flat[at] = self.merged[slot[at]]
            flat = np.delete(flat, at + 1)
        return len(flat)

    def _learn(self, pieces: set[str]) -> None:
        if len(self.words) > KNOWN_PIECES:
            self.words.clear()
        cut = {p: [p] if p in self.bpe.specials else self.bpe.split(p) for p in pieces}
        new = list({w for words in cut.values() for w in words}.difference(self.words))
        self.words.update(dict.fromkeys(new, 1))
        plain = []
        for word in new:
            if word in self.bpe.specials:
                continue
            if len(word) > LONG:
                self.words[word] = self.long_length(word.encode())
            else:
                plain.append(word)
        if plain:
            self.words.update(zip(plain, self.merged_lengths([w.encode() for w in plain]).tolist()))
        for piece, words in cut.items():
            self.pieces[piece] = sum(map(self.words.__getitem__, words))

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        cut = [self.bpe.pieces(t) for t in texts]
        seen = set().union(*cut)
        if new := seen.difference(self.pieces):
            if len(self.pieces) + len(new) > KNOWN_PIECES:
                self.pieces.clear()
                new = seen
            self._learn(new)
        return [sum(map(self.pieces.__getitem__, pieces)) for pieces in cut]


def counter(tokenizer: str) -> Counter:
    """The counter of a tokenizer file's text; a worker keeps it for the tasks that follow."""
    return remember(("counter", tokenizer), lambda: Counter(ByteBpe.parse(tokenizer)))


def count_tokens(df: DataFrame, tokenizer_file: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Adds ``count_col`` (long): how many tokens the ``tokenizers`` library gives for each whole text.

    No special tokens are added; special strings inside a text count as one
    token each. A null or empty text has 0. An existing ``count_col`` is
    replaced; all other columns and rows pass through in one narrow job.
    """
    shared = share_tokenizer(df, tokenizer_file)
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() != count_col.lower()]
    source = free_name(df.columns, "source_text")
    schema = T.StructType([*df.select(*kept).schema.fields, T.StructField(count_col, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = counter(shared.value)
        for batch in batches:
            counts = known.count([t or "" for t in batch.column(batch.num_columns - 1).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())], names=schema.names)

    return df.select(*kept, F.col(f"`{text_col}`").alias(source)).mapInArrow(run, schema)
