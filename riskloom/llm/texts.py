"""NumPy helpers with which a task finds and fingerprints the words of a batch of texts."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one. The shifts and multipliers are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(earlier: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The fingerprint of a sequence, from that of its beginning and that of its last item."""
    return mix64(earlier * _GOLDEN_RATIO + following)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of runs of these lengths, the number of its run and its place in that run."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - lengths_to_offsets(lengths)[runs]


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Consecutive slices of items. Without its last item, each adds up to less than ``limit``."""
    firsts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*firsts.tolist(), len(sizes)])
    ]


def iter_text_chunks(
    texts: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Whole texts as UTF-8, about ``limit`` bytes at a time to bound working memory, with their rows. Null is empty."""
    encoded = pc.fill_null(texts.cast(pa.large_binary()), b"")
    for rows in slice_by_size(pc.binary_length(encoded).to_numpy(), limit):
        yield rows, encoded[rows].to_pylist()


class WordSpans:
    """The words of some texts: runs of bytes other than ASCII white space.

    ``data`` holds the texts with a line break around each. Word i is ``data[starts[i]:ends[i]]``; text t begins at byte
    ``text_starts[t]`` and has the ``counts[t]`` words from ``offsets[t]`` on.
    """

    def __init__(self, texts: Sequence[bytes]):
        self._buffer = b"\n".join([b"", *texts, b" " * 8])
        self.data = np.frombuffer(self._buffer, np.uint8)
        blank = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def bytes_at(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Up to eight bytes from each position, as one number."""
        eights = np.ndarray(len(self._buffer) - 7, "<u8", self._buffer, strides=(1,))
        return eights[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def fingerprints(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word."""
        lengths = self.ends - self.starts
        hashes = combine_hashes(
            lengths.view(np.uint64), self.bytes_at(self.starts, lengths)
        )
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            hashes[longer] = combine_hashes(
                hashes[longer],
                self.bytes_at(self.starts[longer] + done, lengths[longer] - done),
            )
            longer = longer[lengths[longer] > done + 8]
        for word in longer.tolist():
            hashes[word] = xxhash.xxh3_64_intdigest(
                self._buffer[self.starts[word] : self.ends[word]]
            )
        return hashes
