"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per text."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from acreline.llm.arrays import sizes_to_offsets, pack, concat_ranges, unpack

_SPACE = ord(" ")
_WHITE_SPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_SYMBOLS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)
_NON_ASCII_SYMBOL = r"[^\x00-\x7f\pL\pN\pM]"

# Fibonacci hashing constant (2^64 divided by the golden ratio): odd, with well-distributed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """Words split on ASCII whitespace and indexed consecutively across a batch of texts. Null texts have no words.

    Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``. ``data`` holds the concatenated texts, each starting at
    ``text_bounds[i]`` and followed by a space. Word ``w`` is ``data[starts[w]:ends[w]]``.
    """

    def __init__(
        self, texts: pa.Array, translation_table: bytes = _WHITE_SPACE_TO_SPACE
    ):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.data, self.text_bounds = unpack(padded)
        self._blanked = np.frombuffer(
            (b" " + self.data.tobytes()).translate(translation_table), np.uint8
        )
        word_boundaries = np.flatnonzero(np.diff(self._blanked != _SPACE))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.sizes = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def run_starts(self, length: int) -> np.ndarray:
        """Return the starting word index of every n-gram of ``length`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.sizes - length + 1, 0))

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes and offsets of all words, each prefixed with a single space."""
        keep_mask = self._blanked != _SPACE
        keep_mask[self.starts] = True
        return self._blanked[keep_mask], sizes_to_offsets(self.ends - self.starts + 1)

    def runs(self, starts: np.ndarray, lengths: np.ndarray | int) -> map:
        """Return a lazy iterator over the bytes of each n-gram, with words joined by single spaces."""
        data, offsets = self.spaced()
        spans = map(
            slice, (offsets[starts] + 1).tolist(), offsets[starts + lengths].tolist()
        )
        return map(data.tobytes().__getitem__, spans)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        dictionary_array = pack(*self.spaced()).dictionary_encode()
        return hash_values(dictionary_array.dictionary)[
            dictionary_array.indices.to_numpy()
        ]


def replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark allows in strings, with the Unicode replacement character."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in raw], pa.string())
    return texts


def extract_terms(texts: pa.Array) -> Words:
    """Extract lowercase alphanumeric terms for case- and punctuation-insensitive matching."""
    lowercased = pc.utf8_lower(replace_invalid_utf8(texts))
    return Words(
        pc.replace_substring_regex(lowercased, _NON_ASCII_SYMBOL, " "),
        _SYMBOLS_TO_SPACE,
    )


def hash_values(values: pa.Array, seed: int = 0) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(False), repeat(seed)),
        np.uint64,
        len(values),
    )


def hash_skipgrams(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash the skip-gram starting at each word. The ones in ``mask`` (e.g. ``"1101"``) select the words to include.

    The mask seeds the hash, so different masks give unrelated hashes. Trailing positions where the mask does not fit
    are omitted.
    """
    combined = np.full(
        max(len(hashes) - len(mask) + 1, 0),
        xxhash.xxh3_64_intdigest(mask.encode()),
        np.uint64,
    )
    for offset in (offset for offset, digit in enumerate(mask) if digit == "1"):
        combined ^= hashes[offset : offset + len(combined)]
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined
