"""Text columns as flat numpy arrays, and fast hashes of any stretch of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, so that the arrays
# beside them, which take many times the bytes, stay small whatever the size of
# an Arrow batch: Python workers hold on to the most they ever needed. One
# longer text makes a slice of its own.
SLICE_BYTES = 1 << 18

_U64 = np.uint64


def utf8_column(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its ``rows + 1`` offsets; null counts as empty."""
    column = batch.column(batch.schema.get_field_index(name)).cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each, at least one row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = values.astype(_U64)
    x ^= x >> _U64(30)
    x *= _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


class PrefixHash:
    """Polynomial hashes of any stretch of a symbol array, modulo 2**64.

    ``prefix[i]`` sums ``value(symbol) * BASE**position`` over the first ``i``
    symbols; the hash of a stretch is a difference of two prefixes, shifted
    back to position zero, so equal stretches hash alike wherever they are.
    """

    BASE = 0x9E3779B97F4A7C15
    INVERSE = pow(BASE, -1, 1 << 64)
    _powers = (np.ones(1, _U64), np.ones(1, _U64))

    @classmethod
    def powers(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers 0 to ``n`` of the base and of its inverse."""
        if len(cls._powers[0]) <= n:
            made = []
            for base in (cls.BASE, cls.INVERSE):
                steps = np.full(max(n + 1, SLICE_BYTES), base, _U64)
                steps[0] = 1
                made.append(np.multiply.accumulate(steps))
            cls._powers = tuple(made)
        return cls._powers

    def __init__(self, symbols: np.ndarray, values: np.ndarray | None = None):
        """``values`` maps small symbols to 64-bit values; without it they are mixed."""
        mapped = values[symbols] if values is not None else mix(symbols.astype(_U64) + _U64(1))
        up, self.down = self.powers(len(symbols) + 1)
        self.prefix = np.zeros(len(symbols) + 1, _U64)
        np.cumsum(mapped * up[: len(symbols)], out=self.prefix[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Mixed hashes of the stretches ``[start, stop)``."""
        return mix((self.prefix[stop] - self.prefix[start]) * self.down[start])


BYTE_VALUES = mix(np.arange(1, 257, dtype=_U64))
