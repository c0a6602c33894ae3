"""Numbers that stand for words, so that whole texts become arrays, and what workers remember between tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from typing import Any

import numpy as np

KNOWN_WORDS = 300_000  # words remembered per worker; bounds memory, others are coded each time
_REMEMBERED: dict[Hashable, Any] = {}


def remember(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returned for this key, as long as the worker asks for no other key.

    A Python worker serves many tasks and operators one after another; it keeps
    the tables of one of them, so their sizes do not add up.
    """
    if key not in _REMEMBERED:
        _REMEMBERED.clear()
        _REMEMBERED[key] = make()
    return _REMEMBERED[key]


class WordCodes(dict):
    """The unsigned 64-bit code that ``code_of`` gives for each word, remembered."""

    def __init__(self, code_of: Callable[[str], int]):
        super().__init__()
        self.code_of = code_of

    def __missing__(self, word: str) -> int:
        code = self.code_of(word)
        if len(self) < KNOWN_WORDS:
            self[word] = code
        return code

    def of(self, words: Sequence[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mix(codes: np.ndarray, kind: int) -> np.ndarray:
    """Spreads codes over 64 bits, differently for each ``kind`` of feature."""
    codes = (codes + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    return (codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(16)
