"""Words of a corpus that differ by one letter, and the usual form of rare ones.

The vocabulary is an acceptor A, an automaton that reads exactly its words. The
pairs of words one edit apart are what A, a transducer E for one inserted,
deleted or replaced letter, and A again accept when composed. Until the edit,
both copies of A read the same letters and are in the same state; after it they
read the same letters from two states. So all pairs follow from each state's
pairs of next letters and from what two states accept alike, worked out once
for each two states of the minimised automaton.

The composition is cut by where it starts. The edit lies in one half of the
longer word and the words share the other, so each shared half, read as the
beginning or backwards from the end, leads to its own initial state, whose pairs
one task enumerates. Halves shared by very many words are cut further, into
pairs of bounded parts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwell.llm.chains import chain_ends
from alertwell.llm.tables import prepare_workers

WORD = re.compile("[A-Za-zÀ-ÿ]+")
COUNTED_AT_ONCE = 200_000  # different words that a task counts before it passes them on
PART = 20_000  # words of one shared half that a task composes with as many others


class Acceptor:
    """The smallest automaton that accepts exactly the given words, which come sorted and without repeats.

    ``moves[state]`` maps letters to states; the start is the last state.
    """

    def __init__(self, words: Iterable[str]):
        self.moves: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}
        path: list[tuple[dict[str, int], list[bool]]] = [({}, [False])]
        last = ""
        for word in words:
            common = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            self._close(path, last, common)
            path += [({}, [False]) for _ in word[common:]]
            path[-1][1][0] = True
            last = word
        self._close(path, last, 0)
        self.start = self._state(*path[0])

    def _state(self, moves: dict[str, int], final: list[bool]) -> int:
        key = (final[0], *moves.items())
        if key not in self._known:
            self._known[key] = len(self.moves)
            self.moves.append(moves)
            self.final.append(final[0])
        return self._known[key]

    def _close(self, path: list, word: str, depth: int) -> None:
        """Gives a number to every state of the last word below ``depth``, sharing equal ones."""
        while len(path) > depth + 1:
            state = self._state(*path.pop())
            path[-1][0][word[len(path) - 1]] = state


class Composition:
    """Pairs of accepted words one edit apart: the acceptor, a one-edit transducer and the acceptor, composed."""

    def __init__(self, acceptor: Acceptor):
        self.acceptor = acceptor
        self._alike: dict[tuple[int, int], list[str]] = {}
        self._edits: dict[int, list[tuple[str, str, str]]] = {}

    def alike(self, a: int, b: int) -> list[str]:
        """The endings that both states accept."""
        key = (a, b) if a < b else (b, a)
        if key not in self._alike:
            moves, final = self.acceptor.moves, self.acceptor.final
            found, open_pairs = [], [("", *key)]
            while open_pairs:
                read, p, q = open_pairs.pop()
                if final[p] and final[q]:
                    found.append(read)
                few, many = sorted((moves[p], moves[q]), key=len)
                open_pairs += [(read + letter, few[letter], many[letter]) for letter in few if letter in many]
            self._alike[key] = found
        return self._alike[key]

    def edits(self, state: int) -> list[tuple[str, str, str]]:
        """(letter, other letter or none, ending) of every edit at a state.

        A letter deleted from a row of equal ones counts at the last of them only.
        """
        if state not in self._edits:
            moves = list(self.acceptor.moves[state].items())
            found = [(a, "", end) for a, to in moves for end in self.alike(to, state) if not end.startswith(a)]
            for i, (a, to) in enumerate(moves):
                found += [(a, b, end) for b, other in moves[i + 1 :] for end in self.alike(to, other)]
            self._edits[state] = found
        return self._edits[state]

    def pairs(self) -> Iterator[tuple[str, str]]:
        """Each pair once, the longer word first."""
        open_states = [("", self.acceptor.start)]
        while open_states:
            read, state = open_states.pop()
            for a, b, end in self.edits(state):
                yield read + a + end, read + b + end
            open_states += [(read + letter, to) for letter, to in self.acceptor.moves[state].items()]


def count_words(df: DataFrame, text_col: str = "text") -> DataFrame:
    """(``word``, ``n``): how often each run of Latin letters occurs, A-Z lower-cased. A null text has none."""
    prepare_workers(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(WORD.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield counted()
                    counts.clear()
        yield counted()

    return df.select(F.col(f"`{text_col}`")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(``word``, ``near``, ``near_n``) for any two words of (``word``, ``n``) that are one edit apart, both ways.

    Words are distinct, not null and have two letters at least.
    """
    prepare_workers(vocabulary.sparkSession)
    size = F.char_length("word")
    halves = []
    for longer in (size, size + 1):  # the word as the longer or equal one of a pair, and as the shorter
        half = F.floor(longer / 2).cast("int")
        rest = (longer - half).cast("int")
        halves += [
            F.struct(F.lit(True).alias("starts"), longer.alias("longer"), F.substring("word", F.lit(1), half).alias("shared"), F.expr("word").substr(half + 1, size).alias("rest")),
            F.struct(F.lit(False).alias("starts"), longer.alias("longer"), F.expr("word").substr(size - rest + 1, rest).alias("shared"), F.substring("word", F.lit(1), size - rest).alias("rest")),
        ]
    start = ["starts", "longer", "shared"]
    placed = vocabulary.select("n", F.inline(F.array(*halves)))
    parts = placed.groupBy(*start).agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"), F.count(F.lit(1)).alias("words")).where("words > 1")
    own = F.pmod(F.xxhash64("rest"), F.col("parts")).cast("int")
    dealt = placed.join(parts, start).select("*", own.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    task = [*start, "i", "j"]
    dealt = dealt.select(*start, F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "rest", "part", "n")

    def compose(key: tuple, words: dict[str, tuple[int, int]]) -> Iterator[tuple[str, int, str, int]]:
        starts, longer, shared, i, j = key
        full = longer - len(shared)
        for a, b in Composition(Acceptor(words)).pairs():
            (part_a, n_a), (part_b, n_b) = words[a], words[b]
            if len(a) != full or {part_a, part_b} != {i, j}:
                continue  # found from another initial state or by another task
            if starts:
                yield shared + a, n_a, shared + b, n_b
            elif len(a) == len(b) or not _row_goes_on(a, b, shared):
                yield a + shared, n_a, b + shared, n_b

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, words = None, {}
        for batch in batches:
            found = []
            for *now, rest, part, n in zip(*(column.to_pylist() for column in batch.columns)):
                if now != key:
                    found += compose(key, words) if len(words) > 1 else []
                    key, words = now, {}
                words[rest] = part, n
            yield _both_ways(found)
        yield _both_ways(list(compose(key, words)) if len(words) > 1 else [])

    return dealt.repartition(*task).sortWithinPartitions(*task, "rest").mapInArrow(run, "word string, near string, near_n long")


def _row_goes_on(a: str, b: str, after: str) -> bool:
    """Whether the letter that ``a`` has and ``b`` lacks is followed by its like in ``after``."""
    return a[-1] == after[0] and a[:-1] == b


def _both_ways(pairs: list[tuple[str, int, str, int]]) -> pa.RecordBatch:
    a, n_a, b, n_b = zip(*pairs) if pairs else ((), (), (), ())
    columns = [pa.array([*a, *b], pa.string()), pa.array([*b, *a], pa.string()), pa.array([*n_b, *n_a], pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["word", "near", "near_n"])


def spelling_variants(df: DataFrame, text_col: str = "text", *, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Every word of the texts with the form that it is probably a variant of.

    Words have ``least_letters`` letters and ``least_count`` occurrences (``n``)
    or more. ``form`` is the most frequent word one edit away (of equal ones the
    first in code-point order) if it occurs ``times`` as often, with its count
    ``form_n``, else null. ``root`` is where forms of forms end, ``n_near`` the
    number of words one edit away. Texts without words add nothing.
    """
    words = count_words(df, text_col).where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count)).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = F.col("best.order") * -1 >= F.col("n") * times
    formed = words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.order")).alias("form_n"),
    ).checkpoint()
    roots = chain_ends(formed.where("form IS NOT NULL").select(F.col("word").alias("id"), F.col("form").alias("next"), F.lit(1).alias("step")))
    ended = formed.join(roots.select(F.col("id").alias("word"), F.col("last").alias("root")), "word", "left")
    return ended.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
