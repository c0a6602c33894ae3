"""Vocabulary, merges and text splitting of a byte-level BPE tokenizer file.

A tokenizer file is the JSON that the ``tokenizers`` library writes. Text is
cut at the file's special strings first, then into pre-tokens by the pattern of
byte-level BPE; merges never cross either boundary.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass, field

import regex

# White space as Unicode defines it; ``\\s`` of the regex module also takes U+001C to U+001F.
SPACE = r"\t\n\x0b\f\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d"
    r"| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

# Where no two white-space characters meet, pre-tokens end before every single space and around every line break.
PIECE = re.compile(r" ?[^ \n]+|[ \n]")
SPACE_RUN = re.compile(r"\s\s")
KNOWN_PIECES = 400_000  # pieces and pre-tokens remembered per worker; bounds memory, others are encoded each time


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: printable bytes themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in printable}
    others = [b for b in range(256) if b not in set(printable)]
    return letters | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class ByteBpe:
    """What a tokenizer file holds: token bytes by id, merges in rank order, special strings."""

    tokens: dict[int, bytes]
    merges: list[tuple[int, int, int]]  # left id, right id, merged id; lowest rank first
    specials: dict[str, int]
    split: Callable[[str], list[str]] = field(init=False, repr=False)  # pre-tokens of a text without special strings
    _special: regex.Pattern | None = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.split = regex.compile(PRE_TOKEN).findall
        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    @classmethod
    def parse(cls, text: str) -> ByteBpe:
        """Reads the file's text; refuses files whose settings are not plain byte-level BPE."""
        spec = json.loads(text)
        model, pre = spec["model"], spec["pre_tokenizer"] or {}
        plain = (
            model["type"] == "BPE" and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
            and not pre.get("add_prefix_space") and not spec["normalizer"] and not model.get("ignore_merges")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
        )
        if not plain:
            raise ValueError("not a plain byte-level BPE tokenizer file")
        letters, ids = byte_letters(), model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        tokens = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens |= {i: content.encode() for content, i in specials.items()}
        return cls(tokens, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], specials)

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        with open(path, encoding="utf-8") as f:
            return cls.parse(f.read())

    def pre_tokens(self, text: str) -> list[str]:
        """The text's pre-tokens in order; special strings stand as pre-tokens of their own."""
        if not self.has_special(text):
            return self.split(text)
        out: list[str] = []
        for part in self._special.split(text):
            if part in self.specials:
                out.append(part)
            elif part:
                out += self.split(part)
        return out

    def has_special(self, text: str) -> bool:
        return any(s in text for s in self.specials)

    def pieces(self, text: str) -> list[str]:
        """The text cut where pre-tokens end, in fewer parts than ``pre_tokens`` where that is quicker.

        Each piece holds whole pre-tokens and splits into the same ones alone.
        """
        if SPACE_RUN.search(text) or self.has_special(text):
            return self.pre_tokens(text)
        return PIECE.findall(text)


class PieceIds(dict):
    """Ids, as little-endian unsigned 32-bit bytes, of each text piece; fills itself on first use.

    ``encode_word`` gives the ids of one pre-token that is no special string.
    """

    def __init__(self, bpe: ByteBpe, encode_word: Callable[[str], bytes]):
        super().__init__({s: i.to_bytes(4, "little") for s, i in bpe.specials.items()})
        self.bpe = bpe
        self.encode_word = encode_word

    def __missing__(self, piece: str) -> bytes:
        out = b"".join(map(self._word, self.bpe.split(piece)))
        if len(self) < KNOWN_PIECES:
            self[piece] = out
        return out

    def _word(self, word: str) -> bytes:
        ids = self.get(word)  # a pre-token is also the only one of the piece that it makes alone
        if ids is None:
            ids = self.encode_word(word)
            if len(self) < KNOWN_PIECES:
                self[word] = ids
        return ids

    def encode_text(self, text: str) -> bytes:
        """Ids of a whole text."""
        return b"".join(map(self.__getitem__, self.bpe.pieces(text)))
