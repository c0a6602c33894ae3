"""Toxicity scores by logistic regression over hashed words.

A text's features are its words, word stems, word pairs and pairs with one word
between, so that a toxic word counts in any inflection and in any length of
text. The model is fitted by FTRL-proximal (see ``hashed_linear``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, groupby, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwell.llm.hashed_linear import learn, slots_of, with_scores
from alertwell.llm.tables import prepare_workers, until_done
from alertwell.llm.words import WordCodes, remember

TRAINING_TEXTS = 12_000
UNKNOWN = -2.0  # log-odds of a text that no label tells anything about: toxic in about one of eight cases
TOGETHER = 1 << 20  # characters of texts whose words are looked up together; bounds memory
LETTERS = re.compile(r"[^\W\d_]+")


def _stem_codes() -> WordCodes:
    """Codes of stems of up to six letters, and of their first four."""
    return WordCodes(lambda stem: crc32(stem[:4].encode()) << 32 | crc32(stem.encode()))


def words_of(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The lower-case words of some texts, the place in them of every word that occurs, and where each text's places end.

    No word goes across white space, so words are only looked for once in each
    distinct piece between white space. The ends begin with a zero.
    """
    pieces = pc.utf8_split_whitespace(pa.array([text.lower() for text in texts], pa.large_string()))
    distinct = pieces.flatten().dictionary_encode()
    words, ends = [], [0]
    for piece in distinct.dictionary.to_numpy(zero_copy_only=False):
        words += [piece] if piece.isalpha() else LETTERS.findall(piece)
        ends.append(len(words))
    places = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.arange(len(words), dtype=np.int32)))
    occurring = places.take(distinct.indices)
    return words, occurring.flatten().to_numpy(), occurring.offsets.to_numpy()[pieces.offsets.to_numpy()]


def features(texts: list[str]) -> Iterator[np.ndarray]:
    """The slots of each text's features, unsorted and with repeats."""
    read = accumulate(map(len, texts))
    for _, group in groupby(zip(read, texts), lambda text: text[0] // TOGETHER):
        found, places, ends = words_of([text for _, text in group])
        word_codes = np.array([crc32(word.encode()) for word in found], dtype=np.uint64)
        stem_codes = remember("toxicity", _stem_codes).of([word[:6] for word in found])
        for start, end in pairwise(ends):
            words, stems = word_codes[places[start:end]], stem_codes[places[start:end]]
            ahead = words * np.uint64(0x100000001B3)
            yield slots_of([words, stems >> np.uint64(32), stems & np.uint64(0xFFFFFFFF), ahead[:-1] + words[1:], ahead[:-2] + words[2:]])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    training_texts: int = TRAINING_TEXTS,
) -> dict[int, float]:
    """Weights by slot, learned from at most ``training_texts`` labelled documents.

    They are chosen by a hash of their id. Labels other than 0 and 1, and ids
    that no document has, are left out; of rows that share an id one counts.
    Without enough examples every text scores as ``UNKNOWN`` says, so none is
    taken for toxic.
    """
    prepare_workers(docs.sparkSession)
    key = F.col(f"`{id_col}`")
    chosen = (
        labels.where(F.col(f"`{label_col}`").isin(0, 1) & key.isNotNull())
        .groupBy(key.alias("id")).agg(F.max(f"`{label_col}`").cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(training_texts)
    )
    texts = docs.select(key.alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in until_done(batches):
            found = [np.unique(of_text).tobytes() for of_text in features(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(found, pa.binary())], names=["id", "label", "slots"])

    id_type = docs.schema[id_col].dataType.simpleString()
    examples = texts.join(F.broadcast(chosen), "id").select("id", "label", "text")  # at most training_texts short rows
    return learn(examples.mapInArrow(slots, f"id {id_type}, label int, slots binary").dropDuplicates(["id"]), UNKNOWN)


def score_toxicity(df: DataFrame, model: dict[int, float], text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Adds ``score_col``: how likely the whole text is toxic, from 0 to 1.

    A null text counts as empty and gets the score of a text without words. An
    existing ``score_col`` is replaced; all rows and other columns pass through.
    """
    return with_scores(df, model, features, text_col, score_col)
