"""Words of many texts at once, as numpy arrays of positions and 64-bit hashes.

Texts arrive as Arrow string columns.  ``chunks`` cuts a column into runs of
whole texts of about a megabyte, so memory stays bounded however many texts a
batch holds, and ``Words`` finds every word of a chunk without a Python loop.
Hashes of words and of word sequences are differences of running sums of a
polynomial, modulo 2**64, so a window of any length costs the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers evenly (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            size = max(n, 2 * len(self.tables[0]))
            for k, base in enumerate(self.bases):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                self.tables[k] = np.cumprod(steps)
        return self.tables[0][:n], self.tables[1][:n]


_byte_powers, _word_powers = Powers(_BYTE_BASE), Powers(_WORD_BASE)


def running(values: np.ndarray) -> np.ndarray:
    """Running totals with a leading zero."""
    out = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=out[1:])
    return out


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Membership table of the byte values in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for lo, hi in ranges:
        table[lo : hi + 1] = True
    return table


#: Words are runs of anything but ASCII white space.
SPACED = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters, digits and anything outside ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
AS_IS = np.arange(256, dtype=np.uint8)
#: A-Z to a-z, everything else unchanged.
LOWER = AS_IS + np.uint8(32) * byte_class((0x41, 0x5A))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offsets of each text); NULL is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, bytes, offsets) for runs of whole texts of about ``size`` bytes."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), first + 60_000)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Words:
    """Every word of a chunk of texts.

    ``start`` and ``end`` are byte positions in the chunk, ``first[i]`` is the
    number of text i's first word (one more entry closes the last text), and
    ``text`` gives each word's text.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, members: np.ndarray, fold: np.ndarray = AS_IS):
        self.data = data if fold is AS_IS else fold[data]
        self.offsets = offsets
        self.inside = members[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = self.inside
        before[offsets] = False
        after = np.zeros(len(data) + 1, bool)
        after[:-1] = self.inside
        after[offsets] = False
        self.start = np.flatnonzero(self.inside & ~before[:-1])
        self.end = np.flatnonzero(self.inside & ~after[1:]) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.count = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.count)), self.count)
        self._sums: np.ndarray | None = None

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(self.data, self.start, self.end)

    def windows(self, length: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(first words, hashes) of all windows of ``length`` words inside one text."""
        sums = self._running(hashes)
        at = np.arange(max(0, len(self.start) - length + 1))
        at = at[at + length <= self.first[1:][self.text[at]]]
        return at, self._between(sums, at, at + length)

    def whole(self, hashes: np.ndarray | None = None) -> np.ndarray:
        """A hash of each text's whole word sequence."""
        return self._between(self._running(hashes), self.first[:-1], self.first[1:])

    def spans(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the words from ``first`` up to ``end`` (exclusive), once other windows were hashed."""
        return self._between(self._running(None), first, end)

    def _running(self, hashes: np.ndarray | None) -> np.ndarray:
        if self._sums is None:
            values = self.hashes() if hashes is None else hashes
            self._sums = running(values * _word_powers.upto(len(values))[0])
        return self._sums

    @staticmethod
    def _between(sums: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        return mix((sums[hi] - sums[lo]) * _word_powers.upto(len(sums))[1][lo] + (hi - lo).astype(np.uint64))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span of ``data``."""
    up, down = _byte_powers.upto(len(data) + 1)
    sums = running(BYTE_VALUES[data] * up[: len(data)])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags within each text's span."""
    total = running(flags.astype(np.int64))
    return total[offsets[1:]] - total[offsets[:-1]]


def parts_by_group(group: np.ndarray, groups: int, **columns: np.ndarray) -> dict[str, pa.Array]:
    """One row per group that occurs, each column's values as one binary blob, without a Python loop.

    The order of the rows within a group is kept.
    """
    order = np.argsort(group, kind="stable")
    counts = np.bincount(group, minlength=groups)
    present = np.flatnonzero(counts)
    edges = running(counts[present])
    out = {"part": pa.array(present, pa.int32())}
    for name, values in columns.items():
        values = np.ascontiguousarray(values[order])
        bounds = (edges * values.itemsize).astype(np.int32)
        out[name] = pa.Array.from_buffers(pa.binary(), len(present), [None, pa.py_buffer(bounds), pa.py_buffer(values)])
    return out


def joined(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """The numbers of all blobs of a column, in order; NULL holds none."""
    parts = [np.zeros(0, dtype)]
    for chunk in column.chunks:
        _, offsets, data = chunk.buffers()
        if len(chunk) and data is not None:
            ends = np.frombuffer(offsets, np.int32)[[chunk.offset, chunk.offset + len(chunk)]]
            parts.append(np.frombuffer(data, np.uint8)[ends[0] : ends[1]].view(dtype))
    return np.concatenate(parts)


def one_list(values: np.ndarray, rows: int) -> pa.Array:
    """``values`` as the only filled row, the first, of a list column."""
    return pa.ListArray.from_arrays(pa.array([0] + [len(values)] * rows, pa.int32()), values)


def columns_of(schema: str, rows: int, **given: pa.Array) -> pa.RecordBatch:
    """A record batch of ``schema``; columns not given are NULL."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}
    fields = [f.strip().split(" ") for f in schema.split(",")]
    return pa.RecordBatch.from_arrays([given.get(n, pa.nulls(rows, kinds[k])) for n, k in fields], [n for n, _ in fields])
