"""The Elias-Fano code of a non-decreasing sequence of unsigned integers, with random access.

Of ``n`` values up to ``u``, the low ``log2(u / n)`` bits are packed as they are. The high bits of
value ``i`` set bit ``high + i`` of a vector under ``3n`` bits long. The place of every 128th set
bit is kept as well, so selecting the ``i``-th scans a few words.
"""

import struct
from typing import NamedTuple

import numpy as np

_SAMPLE_STEP = 128

# Header fields: value count, low bits per value, and 64-bit word counts for the low and high bits.
_HEADER = "<4I"
_HEADER_BYTES = struct.calcsize(_HEADER)
_ONE = np.uint64(1)


class EliasFano(NamedTuple):
    """An encoded sequence of ``size`` values."""

    size: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing sequence."""
        values = np.asarray(values, np.uint64)
        if not len(values) or np.any(values[1:] < values[:-1]):
            raise ValueError("the values must be at least one, in non-decreasing order")
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        bits = np.unpackbits(values.astype("<u8").view(np.uint8), bitorder="little")
        positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
            len(values)
        )
        highs = np.zeros(positions[-1] + 1, np.uint8)
        highs[positions] = 1
        lows = _words(bits.reshape(-1, 64)[:, :low_bits].ravel())
        return cls(
            len(values),
            low_bits,
            lows,
            _words(highs),
            positions[::_SAMPLE_STEP].astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, buffer: bytes | memoryview) -> "EliasFano":
        """Deserialize the output of ``to_bytes`` as a zero-copy view."""
        size, low_bits, n_lows, n_highs = struct.unpack_from(_HEADER, buffer)
        words = np.frombuffer(buffer, "<u8", n_lows + n_highs, _HEADER_BYTES)
        samples = np.frombuffer(buffer, "<u4", offset=_HEADER_BYTES + words.nbytes)
        return cls(size, low_bits, words[:n_lows], words[n_lows:], samples)

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, high bits and samples, in that order."""
        header = struct.pack(
            _HEADER, self.size, self.low_bits, len(self.lows), len(self.highs)
        )
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    def select(self, indexes: np.ndarray | list[int]) -> np.ndarray:
        """Decode only the values at the given indexes."""
        indexes = np.asarray(indexes, np.int64)
        if np.any((indexes < 0) | (indexes >= self.size)):
            raise IndexError(f"the sequence has {self.size} values")
        high = (self._place_of_set_bit(indexes) - indexes).astype(np.uint64)
        word, shift = np.divmod(
            indexes.astype(np.uint64) * np.uint64(self.low_bits), np.uint64(64)
        )
        low = self.lows[word] >> shift | self.lows[word + _ONE] << _ONE << (
            np.uint64(63) - shift
        )
        return high << np.uint64(self.low_bits) | low & _low_bits_mask(self.low_bits)

    def _place_of_set_bit(self, indexes: np.ndarray) -> np.ndarray:
        word, shift = np.divmod(
            self.samples[indexes // _SAMPLE_STEP].astype(np.int64), 64
        )
        to_skip = indexes % _SAMPLE_STEP + np.bitwise_count(
            self.highs[word] & _low_bits_mask(shift)
        )
        while np.any(
            advance := to_skip >= (popcount := np.bitwise_count(self.highs[word]))
        ):
            to_skip -= popcount * advance
            word += advance
        bit = np.zeros(len(indexes), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            popcount = np.bitwise_count(
                self.highs[word] >> bit.astype(np.uint64) & _low_bits_mask(step)
            )
            advance = to_skip >= popcount
            to_skip -= popcount * advance
            bit += step * advance
        return word * 64 + bit


def _low_bits_mask(n_bits: int | np.ndarray) -> np.ndarray:
    return (_ONE << np.asarray(n_bits, np.uint64)) - _ONE


def _words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, adding a padding word so a read can always span two words."""
    padded = np.pad(bits, (0, 128 - len(bits) % 64))
    return np.packbits(padded, bitorder="little").view("<u8")
