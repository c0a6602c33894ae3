"""Text quality without labels: overlapping heuristics, reconciled and then generalised.

Eight simple checks each vote when a text looks like debris of one kind; every
kind is seen by at least two of them. How far each vote can be trusted is not
known beforehand. Expectation-maximisation over the counts of all vote patterns
finds how often each check fires on good and on bad texts, and so how likely a
text with given votes is bad. A linear model over hashed word shapes learns
these likelihoods from a bounded sample and scores every text.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwell.llm.hashed_linear import learn, slots_of, with_scores
from alertwell.llm.tables import prepare_workers, until_done
from alertwell.llm.words import WordCodes, remember

TRAINING_TEXTS = 12_000
SHARE = 0.08  # of a text's words, beyond which a check votes
ROUNDS = 100  # of expectation-maximisation; it settles well before

# Properties of single words, one bit each; the last two checks compare neighbouring words.
WORD_CHECKS = (
    re.compile(r"[^\w\s.]{2}"),  # symbols side by side
    re.compile(r"[^\w\s.,;:?!'\")\]。，、；：？！،؛؟]$"),  # ends in a symbol that is no punctuation
    re.compile(r"^[^\W\d_]{2,}[^\w]*$"),  # letters only, which count if they are capitals
    re.compile(r"!!$"),  # shouted
    re.compile(r"^[^\w]+$"),  # no letter or digit
    re.compile(r"^[|/\\_=~*#+-]+$"),  # drawn lines and table bars
)
CAPITALS = 2  # the place of the check that also asks for capitals; many scripts have none
CHECKS = len(WORD_CHECKS) + 2
LOWER, UPPER, DIGITS = re.compile(r"[a-zß-öø-ÿ]+"), re.compile(r"[A-ZÀ-ÖØ-Þ]+"), re.compile(r"\d+")
REPEATS = re.compile(r"(.)\1+")


def _code(word: str) -> int:
    """Identity, shape and check bits of a word: 32, 24 and 8 bits."""
    shape = REPEATS.sub(r"\1", DIGITS.sub("0", UPPER.sub("A", LOWER.sub("a", word))))
    bits = sum(1 << i for i, check in enumerate(WORD_CHECKS) if check.search(word) and (i != CAPITALS or word.isupper()))
    return crc32(word.encode()) << 32 | (crc32(shape.encode()) & 0xFFFFFF) << 8 | bits


def codes_of(text: str) -> np.ndarray:
    """Codes of the text's words, which end at white space."""
    return remember("quality", lambda: WordCodes(_code)).of(text.split())


def _repeated(codes: np.ndarray) -> np.ndarray:
    """The shares of the text's words that equal the word before them, and the one before that."""
    words = (codes >> np.uint64(32)).astype(np.uint32)
    return np.array([np.count_nonzero(words[gap:] == words[:-gap]) for gap in (1, 2)]) / max(1, len(codes))


def _shares(codes: np.ndarray) -> np.ndarray:
    """For each check, the share of the text's words that it holds for."""
    flags = codes.astype(np.uint8)
    found = [np.count_nonzero(flags & np.uint8(1 << i)) for i in range(len(WORD_CHECKS))]
    return np.append(np.array(found) / max(1, len(codes)), _repeated(codes))


def votes(codes: np.ndarray) -> int:
    """The checks that find a text bad, one bit each; none do for a text without words."""
    return int(np.packbits(_shares(codes) > SHARE, bitorder="little")[0])


def slots(codes: np.ndarray) -> np.ndarray:
    """Slots of word shapes and of repetition, each with the magnitude of its share of the words."""
    shapes, counts = np.unique((codes >> np.uint64(8)).astype(np.uint32) & np.uint32(0xFFFFFF), return_counts=True)
    size = np.floor(np.log2(np.maximum(counts / max(1, len(codes)), 1e-3))).astype(np.int64) + 16
    repeats = np.ceil(_repeated(codes) * 10).astype(np.uint64) + np.array([0, 32], dtype=np.uint64)
    return slots_of([shapes.astype(np.uint64) << np.uint64(8) | size.astype(np.uint64), repeats])


def features(texts: list[str]) -> Iterator[np.ndarray]:
    """The slots of each text."""
    return (slots(codes_of(text)) for text in texts)


def bad_likelihoods(patterns: dict[int, int]) -> dict[int, float]:
    """How likely a text with each pattern of votes is bad, from the number of texts with each pattern."""
    if not patterns:
        return {}
    fired = np.array([[p >> i & 1 for i in range(CHECKS)] for p in patterns], dtype=float)
    counts = np.array(list(patterns.values()), dtype=float)
    bad = np.clip(fired.sum(axis=1) / 2, 0.02, 0.98)  # at first: two votes are enough
    for _ in range(ROUNDS):
        logs = []
        for share in (bad, 1 - bad):
            total = (counts * share).sum()
            rate = ((counts * share) @ fired + 0.01) / (total + 1)
            rate = np.clip(rate, 1e-4, 1 - 1e-4)
            logs.append(np.log(total + 1) + fired @ np.log(rate) + (1 - fired) @ np.log(1 - rate))
        bad = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -35, 35)))
    return dict(zip(patterns, bad.tolist()))


def chosen_up_to(texts: int, wanted: int) -> int:
    """The bound of a signed 64-bit hash below which about ``wanted`` of any number of texts lie."""
    return min(2**63 - 1, -(2**63) + wanted * 2**64 // max(1, texts))


def train_quality(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", training_texts: int = TRAINING_TEXTS) -> dict[int, float]:
    """Weights by slot of the quality model.

    All texts are voted on; about ``training_texts`` of them, chosen by a hash
    of their id, also serve as examples (of rows that share an id one does).
    Null texts are left out. Without texts the weights are empty, and every
    score is 0.5; a warning says so.
    """
    prepare_workers(docs.sparkSession)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("text IS NOT NULL")
    example = F.xxhash64("id") <= chosen_up_to(rows.count(), training_texts)
    id_type = docs.schema[id_col].dataType.simpleString()

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in until_done(batches):
            texts, wanted = batch["text"].to_pylist(), batch["example"].to_pylist()
            coded = list(map(codes_of, texts))
            found = [np.unique(slots(codes)).tobytes() if w else None for codes, w in zip(coded, wanted)]
            columns = [batch["id"], pa.array(map(votes, coded), pa.int32()), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "votes", "slots"])

    voted = rows.select("id", example.alias("example"), "text").mapInArrow(vote, f"id {id_type}, votes int, slots binary").checkpoint()
    patterns = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}  # 256 at most
    good = [F.lit(x) for pattern, bad in bad_likelihoods(patterns).items() for x in (pattern, 1.0 - bad)]
    examples = voted.where("slots IS NOT NULL").dropDuplicates(["id"])
    if not good or examples.limit(1).count() == 0:
        warnings.warn("no text to learn quality from: every score will be 0.5", stacklevel=2)
        return {}
    return learn(examples.select("id", F.create_map(*good)[F.col("votes")].alias("label"), "slots"))


def score_quality(df: DataFrame, model: dict[int, float], text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """Adds ``score_col``: how likely the whole text is good, from 0 to 1.

    A null text counts as empty. An existing ``score_col`` is replaced; all
    rows and other columns pass through.
    """
    return with_scores(df, model, features, text_col, score_col)
