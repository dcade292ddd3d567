r"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

Splits match `'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`,
but are vectorized over a whole batch using a character class lookup table.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from shelfgate.llm.workers import sizes_to_offsets

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _SPACE = 1, 2, 3
_OUTSIDE_CLASS = {_LETTER: r"\P{L}+", _NUMBER: r"\P{N}+", _SPACE: r"\S+"}


class Pretokenizer:
    """Splits texts into words. Each of the `special_tokens` is always treated as a single word."""

    def __init__(self, special_tokens: Iterable[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or r"\A(?!)")
        self._classes = _build_character_classes()

    def words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of UTF-8 encoded words and each text's offsets into that array."""
        joined = "".join(texts)
        text_offsets = sizes_to_offsets(list(map(len, texts)))
        special_spans = [
            (offset + match.start(), offset + match.end())
            for text, offset in zip(texts, text_offsets)
            for match in self._special.finditer(text)
        ]
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[text_offsets] = is_boundary[np.array(special_spans, np.int64)] = (
            True
        )
        starts = self._word_starts(_code_points(joined), is_boundary)
        for start, stop in special_spans:
            starts[start + 1 : stop] = False

        data = np.frombuffer(joined.encode() + b"\0", np.uint8)
        word_offsets = np.flatnonzero(starts)
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)[word_offsets].astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        return words, np.searchsorted(word_offsets, text_offsets)

    def _word_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of word starts. No rule crosses a text or special token boundary."""
        classes = self._classes[code_points]
        starts = is_boundary.copy()
        starts[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last whitespace character before a word; a plain space attaches to the word.
        is_space = classes == _SPACE
        last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
        starts[last_spaces] = True
        starts[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False
        apostrophes = np.flatnonzero(starts[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
        return starts


@cache
def _build_character_classes() -> np.ndarray:
    """Classify every code point using `tokenizers`, whose Unicode tables differ from Python's."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.zeros(code_points[-1] + 1, np.uint8)
    for class_id, pattern in _OUTSIDE_CLASS.items():
        classes[_code_points(Replace(Regex(pattern), "").normalize_str(all_chars))] = (
            class_id
        )
    return classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
