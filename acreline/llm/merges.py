"""Apply byte pair encoding (BPE) merges to words, lowest-ranked adjacent pair first and leftmost on ties."""

from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from acreline.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges, unpack

# Each vectorised merge is linear in the word length. Above this length, the heap-based implementation is faster.
MAX_MATRIX_WIDTH = 128

Ranks = Mapping[bytes, int]


def merge_bytes(word: bytes, ranks: Ranks) -> list[int]:
    """BPE-encode one word, merging by lowest rank, then leftmost position. A heap keeps very long words fast."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(word[pos : pos + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


class MergeTable:
    """Lookup table from token pairs to merged tokens. Tokens are indexed by position in ``ranks``; -1 means none."""

    def __init__(self, ranks: Ranks):
        self._ranks = dict(ranks)
        token_to_idx = {token: idx for idx, token in enumerate(ranks)}
        merges = {
            token_to_idx[token[:split]] * len(ranks) + token_to_idx[token[split:]]: idx
            for token, idx in token_to_idx.items()
            for split in range(1, len(token))
            if token[:split] in token_to_idx and token[split:] in token_to_idx
        }
        self._tokens = pa.array(list(ranks), pa.large_binary())
        self._rank_of = np.array([*ranks.values(), np.iinfo(np.int64).max])
        self._token_of_byte = np.array(
            [token_to_idx.get(bytes([byte]), -1) for byte in range(256)], np.int32
        )
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), -1], np.int32)

    def encode(self, words: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each word. This is the vectorised equivalent of ``merge_bytes``."""
        packed = pa.array(words, pa.large_binary())
        data, bounds = unpack(packed)
        tokens = self._token_of_byte[data]
        starts = bounds[:-1]
        sizes = np.diff(bounds)
        if (tokens < 0).any():
            raise KeyError(data[tokens < 0][:1].tobytes())
        vocab_idx = pc.index_in(packed, self._tokens).fill_null(-1).to_numpy()
        in_vocab = vocab_idx >= 0

        # A word never has more ids than bytes, so its ids can be written at its byte offset.
        ids = np.empty(len(data), np.int64)
        n_ids = in_vocab.astype(np.int64)
        ids[starts[in_vocab]] = self._rank_of[vocab_idx[in_vocab]]
        for rows, parts in self._merge_side_by_side(
            tokens, starts, np.where(in_vocab, 0, sizes)
        ):
            ids[starts[rows, None] + np.arange(parts.shape[1])], n_ids[rows] = (
                self._rank_of[parts],
                parts.shape[1],
            )
        for row in np.flatnonzero(~in_vocab & (sizes > MAX_MATRIX_WIDTH)):
            token_ids = merge_bytes(words[row], self._ranks)
            ids[starts[row] : starts[row] + len(token_ids)], n_ids[row] = (
                token_ids,
                len(token_ids),
            )
        return to_list_array(ids[concat_ranges(starts, n_ids)], sizes_to_offsets(n_ids))

    def _merge_side_by_side(
        self, tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, token matrix) for fully merged words of up to ``MAX_MATRIX_WIDTH`` bytes.

        Words with the same number of parts share one matrix. Each iteration applies one merge per row, which removes a
        column, and then appends the words whose byte length equals the new width.
        """
        max_width = sizes[sizes <= MAX_MATRIX_WIDTH].max(initial=1)
        rows = np.empty(0, np.int64)
        parts = np.empty((0, max_width), np.int32)
        pairs = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(sizes == width)
            unmerged = tokens[starts[new_rows, None] + np.arange(width)]
            rows = np.concatenate((rows, new_rows))
            parts = np.concatenate((parts, unmerged))
            if width == 1:
                break
            pairs = np.concatenate(
                (pairs, self._token_of_pair(unmerged[:, :-1], unmerged[:, 1:]))
            )
            merge_pos = self._rank_of[pairs].argmin(axis=1)
            merged = pairs[np.arange(len(rows)), merge_pos]
            can_merge = merged >= 0
            yield rows[~can_merge], parts[~can_merge]

            keep_mask = (np.arange(width) != merge_pos[:, None]) & can_merge[:, None]
            rows = rows[can_merge]
            merge_pos = merge_pos[can_merge]
            parts = parts[keep_mask].reshape(len(rows), width - 1)
            pairs = pairs[keep_mask[:, :-1]].reshape(len(rows), width - 2)
            parts[np.arange(len(rows)), merge_pos] = merged[can_merge]
            for adjacent_pos in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((adjacent_pos >= 0) & (adjacent_pos < width - 2))
                column = adjacent_pos[row]
                pairs[row, column] = self._token_of_pair(
                    parts[row, column], parts[row, column + 1]
                )
        yield rows, parts

    def _token_of_pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * len(self._ranks) + right
        return self._merged[self._pairs.get_indexer(keys.ravel())].reshape(keys.shape)
