"""Vectorized word splitting and n-gram hashing, without creating a Python object per word."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from wattmill.llm.frames import lengths_to_offsets, concat_ranges

# Matches one word in Spark regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_LONG_WORD_BYTES = 4 * _LANE_BYTES
_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where every bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class KarpRabin:
    """Polynomial rolling hash over 64-bit values that hashes any slice in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        inverse_powers = np.cumprod(
            np.full(len(values), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values * inverse_powers)]
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the slices with the given starts and lengths."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._powers[starts]
        )


class Words:
    """The words in a batch of texts, indexed consecutively across texts. Null texts have no words.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` spans words ``bounds[t]:bounds[t + 1]``
    and bytes ``offsets[t]:offsets[t + 1]``, where the last byte is an appended space.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: str = string.whitespace
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.data = b" ".join([*encoded, b" " * _LANE_BYTES])
        self.offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
        word_byte_table = bytes(chr(byte) not in separators for byte in range(256))
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), np.bool_)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * np.uint64(_HASH_BASE)
        for offset in range(0, _LONG_WORD_BYTES, _LANE_BYTES):
            remaining = np.flatnonzero(lengths > offset) if offset else slice(None)
            masks = _LANE_MASKS[np.minimum(lengths[remaining] - offset, _LANE_BYTES)]
            hashes[remaining] = mix64(
                hashes[remaining] ^ (lanes[self.starts[remaining] + offset] & masks)
            )
        for i in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def windows(
        self, size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``size`` words within each text.

        With ``keep_short``, a text with at least one word but fewer than ``size`` gives one window.
        """
        min_windows = np.minimum(self.counts, 1) if keep_short else 0
        window_counts = np.maximum(self.counts - size + 1, min_windows)
        window_starts = concat_ranges(self.bounds[:-1], window_counts)
        lengths = (
            np.repeat(np.minimum(self.counts, size), window_counts)
            if keep_short
            else size
        )
        return window_starts, KarpRabin(self.hashes).of(window_starts, lengths)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by at least one span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
