"""Elias-Fano encoding of non-decreasing integers, with random access via select.

For n values up to u, the lowest ``log2(u / n)`` bits of each are stored verbatim. The high bits are
unary-coded: value i sets bit ``high + i``. This uses under ``2 + log2(u / n)`` bits per value,
within about one bit of the theoretical minimum. Decoding value i requires selecting the i-th set
bit, so the position of every 256th set bit is stored as a skip pointer.

Binary layout: count (uint32), low width (uint8), sampled positions (uint32), low bits, high bits.
All fields are little-endian.
"""

import struct

import numpy as np

_HEADER = struct.Struct("<IB")
_SAMPLE_INTERVAL = 256


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing unsigned 64-bit integers. Supports fewer than a billion values."""
    values = np.asarray(values, np.uint64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("the values must not decrease")
    if not len(values):
        return _HEADER.pack(0, 0)
    low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    low_bits = (values[:, None] >> np.arange(low_width, dtype=np.uint64)) & 1 == 1
    positions = (values >> low_width).astype(np.int64) + np.arange(len(values))
    high_bits = np.zeros(positions[-1] + 1, np.bool_)
    high_bits[positions] = True
    buffers = (np.packbits(bits, bitorder="little") for bits in (low_bits, high_bits))
    return b"".join(
        [
            _HEADER.pack(len(values), low_width),
            positions[::_SAMPLE_INTERVAL].astype("<u4"),
            *buffers,
        ]
    )


class EliasFano:
    """A read-only sequence over Elias-Fano encoded bytes. Lookups decode only nearby bytes."""

    def __init__(self, data: bytes) -> None:
        self._count, self._width = _HEADER.unpack_from(data)
        self._samples = np.frombuffer(
            data, "<u4", -(-self._count // _SAMPLE_INTERVAL), _HEADER.size
        )
        bits = np.frombuffer(data, np.uint8)[_HEADER.size + self._samples.nbytes :]
        self._lows, self._highs = np.split(bits, [-(-self._count * self._width // 8)])

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values from index ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"{start}:{stop} is not within {self._count} values")
        if start == stop:
            return np.zeros(0, np.uint64)
        start_sample, offset = divmod(start, _SAMPLE_INTERVAL)
        stop_sample = -(-stop // _SAMPLE_INTERVAL)
        start_bit = int(self._samples[start_sample])
        stop_bit = (
            int(self._samples[stop_sample])
            if stop_sample < len(self._samples)
            else 8 * len(self._highs)
        )
        positions = (
            start_bit
            + np.flatnonzero(_read_bits(self._highs, start_bit, stop_bit))[
                offset : offset + stop - start
            ]
        )
        high_values = (positions - np.arange(start, stop)).astype(np.uint64)
        low_bits = _read_bits(self._lows, start * self._width, stop * self._width)
        bit_weights = 1 << np.arange(self._width, dtype=np.uint64)
        return (
            high_values << self._width
            | low_bits.reshape(stop - start, self._width) @ bit_weights
        )


def _read_bits(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    bits = np.unpackbits(data[start // 8 : -(-stop // 8)], bitorder="little")
    return bits[start % 8 : start % 8 + stop - start]
