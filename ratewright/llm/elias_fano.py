"""Elias-Fano encoding of sorted integers in about 2 + log2(range / count) bits each, with random access.

Each value is split into low bits, stored verbatim, and high bits, encoded in unary: the i-th value
sets bit ``high + i`` of a bit vector, so decoding it requires finding the i-th set bit. This select
query starts from a 32-bit sample of every 256th set bit, which costs an eighth of a bit per value.
"""

import struct
from collections.abc import Sequence

import numpy as np

# Header fields: count, first value and number of low bits.
_HEADER = "<IqB"
_HEADER_BYTES = struct.calcsize(_HEADER)
_VALUES_PER_SAMPLE = 256
# The bit vector uses fewer than three bits per value, and its positions must fit in the 32-bit samples.
MAX_VALUES = 1 << 30


def pack(values: Sequence[int]) -> bytes:
    """Encode non-decreasing 64-bit integers. The layout is: header, select samples, low bits, high bits."""
    values = np.asarray(values, np.int64)
    count = len(values)
    if count > MAX_VALUES or (values[1:] < values[:-1]).any():
        raise ValueError(
            f"Elias-Fano takes up to {MAX_VALUES:,} values in ascending order."
        )
    if not count:
        return struct.pack(_HEADER, 0, 0, 0) + bytes(4)
    offsets = (values - values[0]).view(np.uint64)
    n_low = max(0, (int(offsets[-1]) // count).bit_length() - 1)
    bits = np.unpackbits(
        offsets.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(count, 64)
    set_bit_positions = (offsets >> n_low).astype(np.int64) + np.arange(count)
    high_bits = np.zeros(set_bit_positions[-1] + 1, np.uint8)
    high_bits[set_bit_positions] = 1
    samples = np.append(set_bit_positions[::_VALUES_PER_SAMPLE], len(high_bits)).astype(
        "<u4"
    )
    parts = (
        samples,
        np.packbits(bits[:, :n_low], bitorder="little"),
        np.packbits(high_bits, bitorder="little"),
    )
    return struct.pack(_HEADER, count, values[0], n_low) + b"".join(
        part.tobytes() for part in parts
    )


class EliasFano(Sequence):
    """Random-access view of Elias-Fano encoded values that decodes each value on demand."""

    def __init__(self, packed: bytes):
        self._count, self._first, self._n_low = struct.unpack_from(_HEADER, packed)
        self._samples = np.frombuffer(
            packed, "<u4", -(-self._count // _VALUES_PER_SAMPLE) + 1, _HEADER_BYTES
        )
        low_start = _HEADER_BYTES + self._samples.nbytes
        high_start = low_start + (self._count * self._n_low + 7) // 8
        self._low = packed[low_start:high_start]
        self._high = np.frombuffer(packed[high_start:], np.uint8)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self._count:
            raise IndexError(index)
        byte, bit = divmod(index * self._n_low, 8)
        low_bits = (int.from_bytes(self._low[byte : byte + 9], "little") >> bit) & (
            (1 << self._n_low) - 1
        )
        return self._first + ((self._select(index) - index) << self._n_low | low_bits)

    def _select(self, index: int) -> int:
        """Return the position of the ``index``-th set bit (zero-based)."""
        sample_index, offset = divmod(index, _VALUES_PER_SAMPLE)
        start, end = self._samples[sample_index : sample_index + 2].tolist()
        bits = np.unpackbits(self._high[start // 8 : end // 8 + 1], bitorder="little")[
            start % 8 :
        ]
        return start + int(bits.view(bool).nonzero()[0][offset])
