"""Split texts into pre-tokens, the segments within which BPE merges are applied."""

import sys
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from acreline.llm.arrays import sizes_to_offsets, pack, unpack
from acreline.llm.words import replace_invalid_utf8

# The pre-tokenization regex used with the public rank files, and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _WHITE_SPACE = range(4)


def pre_tokens(pattern: str, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all pattern matches and each text's offsets into it. Null texts have no matches.

    ``SPLIT_PATTERN`` splits at character class boundaries, so it takes a vectorised fast path over the whole batch.
    """
    texts = replace_invalid_utf8(texts).fill_null("")
    if pattern != SPLIT_PATTERN:
        matches = [
            [match[0] for match in regex.finditer(pattern, text)]
            for text in texts.to_pylist()
        ]
        return pa.array(
            list(chain.from_iterable(matches)), pa.binary()
        ), sizes_to_offsets(list(map(len, matches)))
    data, bounds = unpack(texts)
    char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    starts = char_offsets[
        _find_pretoken_starts(code_points, np.searchsorted(char_offsets, bounds))
    ]
    return pack(data, np.append(starts, len(data))), np.searchsorted(starts, bounds)


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from each code point to its character class in ``SPLIT_PATTERN``."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(characters), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_WHITE_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def _find_pretoken_starts(code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the character indices where ``SPLIT_PATTERN`` matches start in the concatenated texts."""
    char_classes = _build_char_class_table().take(code_points)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[bounds] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of each non-trailing whitespace run. If it is a space, it prefixes the next token.
    is_last_whitespace = (
        (char_classes[:-1] == _WHITE_SPACE) & is_start[1:-1] & ~is_boundary[1:-1]
    )
    is_start[:-2] |= is_last_whitespace
    is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_start[:-1])
