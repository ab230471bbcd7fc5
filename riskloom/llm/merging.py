"""Byte-pair encoding (BPE) merges using a bucket queue: one bucket per rank, indexed by a hierarchical bitmap.

Finding the next merge takes three find-first-set operations instead of a scan of the pre-token, so a pre-token of a
million bytes costs no more per byte than a short one. Many pre-tokens share one linked list and one queue, which lets
NumPy vectorize the merges of a whole bucket.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

from riskloom.llm.texts import lengths_to_offsets

_NO_MERGE = np.iinfo(np.int32).max
_WORD_BITS = 64


class RankQueue:
    """Bucket queue of positions by rank. The bitmap marks non-empty buckets, and its upper levels non-zero words."""

    def __init__(self, size: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while size > 1 or not self._levels:
            size = -(-size // _WORD_BITS)
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping those ranked ``_NO_MERGE``."""
        mergeable = np.flatnonzero(ranks != _NO_MERGE)
        if not len(mergeable):
            return
        mergeable = mergeable[np.argsort(ranks[mergeable])]
        positions = positions[mergeable]
        ranks = ranks[mergeable]
        bucket_starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[bucket_starts].tolist(), pairwise([*bucket_starts, len(ranks)])
        ):
            if rank not in self._buckets:
                self._buckets[rank], index = [], rank
                for level in self._levels:
                    index, bit = divmod(index, _WORD_BITS)
                    level[index] |= 1 << bit
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class MergeTable:
    """Merge ranks by token pair. A pair merges if its concatenated bytes form a token, whose id is the rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.boundary = max(ranks.values()) + 1
        self.of_byte = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs = np.array([*(pair for pair, _ in pairs), np.iinfo(np.int64).max])
        self._ranks = np.array([*(rank for _, rank in pairs), _NO_MERGE], np.int32)
        self.of_byte_pair = self.rank(self.of_byte[:, None], self.of_byte[None, :])

    def rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)


def merge_pieces(
    pieces: Sequence[bytes], merges: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE to each piece, lowest rank first and then leftmost. Return all token ids and each piece's offset.

    The pieces form one doubly linked list of tokens, delimited by boundary sentinels that never merge. ``pair_ranks``
    holds the rank of the pair currently starting at each position; queue entries with any other rank are stale and are
    skipped.
    """
    data = np.frombuffer(b"\0".join([b"", *pieces, b""]), np.uint8)
    boundaries = lengths_to_offsets([len(piece) + 1 for piece in pieces])
    tokens = merges.of_byte[data]
    tokens[boundaries] = merges.boundary
    pair_ranks = merges.of_byte_pair[data, np.roll(data, -1)]
    pair_ranks[boundaries] = pair_ranks[boundaries - 1] = _NO_MERGE
    positions = np.arange(len(data), dtype=np.int32)
    prev_pos = positions - 1
    next_pos = positions + 1
    is_active = np.ones(len(data), bool)

    queue = RankQueue(merges.boundary)
    queue.push(positions, pair_ranks)
    while queue:
        rank, bucket = queue.pop()
        candidates = np.sort(bucket[pair_ranks[bucket] == rank])
        if not len(candidates):
            continue
        left = _drop_overlapping_pairs(candidates, next_pos)
        right, before = next_pos[left], prev_pos[left]
        after = next_pos[right]
        token_before = tokens[before]
        follows_merge = np.flatnonzero(before[1:] == right[:-1]) + 1
        before[follows_merge], token_before[follows_merge] = (
            left[follows_merge - 1],
            rank,
        )
        before_ranks = merges.rank(token_before, rank)
        left_ranks = merges.rank(rank, tokens[after])

        # A merge can create a lower-ranked pair that must be merged first, so requeue the rest of the bucket.
        if len(
            preempting := np.flatnonzero(np.minimum(before_ranks, left_ranks) < rank)
        ):
            applied = slice(preempting[0] + 1)
            left = left[applied]
            right = right[applied]
            before = before[applied]
            after = after[applied]
            before_ranks = before_ranks[applied]
            left_ranks = left_ranks[applied]
            deferred = candidates[candidates > left[-1]]
            queue.push(deferred, pair_ranks[deferred])

        tokens[left], next_pos[left], prev_pos[after], is_active[right] = (
            rank,
            after,
            left,
            False,
        )
        pair_ranks[right], pair_ranks[left], pair_ranks[before] = (
            _NO_MERGE,
            left_ranks,
            before_ranks,
        )
        queue.push(
            np.concatenate([before, left]), np.concatenate([before_ranks, left_ranks])
        )

    is_active[boundaries] = False
    return tokens[is_active], np.cumsum(is_active, dtype=np.int32)[boundaries]


def _drop_overlapping_pairs(pairs: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run such as ``aaaa``, where consecutive pairs share a token."""
    overlaps = next_pos[pairs[:-1]] == pairs[1:]
    if not overlaps.any():
        return pairs
    indices = np.arange(len(pairs))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return pairs[(indices - run_starts) % 2 == 0]
