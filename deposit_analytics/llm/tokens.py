"""Vectorised tokenisation of Arrow text columns.

Tasks that read every word of a corpus work on whole chunks of UTF-8 bytes
with numpy instead of creating one Python string per word. A token is a
maximal run of bytes of one class; its identity is a 64-bit polynomial hash
of its (folded) bytes. Two different tokens share a hash with probability
about 2**-64, far below any rate that shows in a count or a similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _byte_codes() -> np.ndarray:
    """One fixed odd 64-bit number per byte value."""
    return np.random.Generator(np.random.PCG64(20_240_601)).integers(
        1, 2**64, size=256, dtype=np.uint64) | np.uint64(1)


def _fold_ascii() -> np.ndarray:
    """Byte values with A-Z mapped to a-z."""
    fold = np.arange(256, dtype=np.uint8)
    fold[ord("A"):ord("Z") + 1] += 32
    return fold


def _classes(punctuation: int) -> np.ndarray:
    """1 for digits, Latin letters and all non-ASCII bytes, 0 for white space
    and controls, ``punctuation`` for the other printable ASCII characters."""
    kind = np.ones(256, dtype=np.uint8)
    for value in range(128):
        if not chr(value).isalnum():
            kind[value] = punctuation if 0x20 < value < 0x7F else 0
    return kind


FOLD = _fold_ascii()
WORDS_ONLY = _classes(punctuation=0)
WORDS_AND_MARKS = _classes(punctuation=2)
_CODES = _byte_codes()[FOLD]


@dataclass
class Tokens:
    """Tokens of consecutive rows ``first_row ...``; row ``i`` of the chunk
    owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray

    def rows(self) -> Iterator[tuple[int, np.ndarray]]:
        for i in range(len(self.bounds) - 1):
            yield self.first_row + i, self.hashes[self.bounds[i]:self.bounds[i + 1]]

    def row_of_token(self) -> np.ndarray:
        """Batch row of every token."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds)) + self.first_row


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection on uint64)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def powers(count: int, base: np.uint64 = _BASE) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64."""
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _hash_chunk(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray,
                first_row: int) -> Tokens:
    rows = len(offsets) - 1
    if not len(data):
        return Tokens(first_row, np.zeros(rows + 1, np.int64), np.zeros(0, np.uint64))
    kind = classes[data]
    edge = np.empty(len(data) + 1, dtype=bool)
    edge[0] = edge[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, lengths = cuts[:-1], np.diff(cuts)
    within = np.arange(len(data)) - np.repeat(starts, lengths)
    coded = _CODES[data] * powers(int(lengths.max()))[within]
    hashes = np.add.reduceat(coded, starts)
    real = kind[starts] != 0
    starts, hashes = starts[real], mix(hashes[real])
    return Tokens(first_row, np.searchsorted(starts, offsets), hashes)


def chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES
           ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first_row, bytes, offsets`` over runs of whole texts of about
    ``chunk_bytes``; a longer text forms a chunk of its own. Null counts as empty."""
    column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[
        column.offset:column.offset + len(column) + 1].astype(np.int64)
    values = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, values[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def tokenize(column: pa.Array, classes: np.ndarray = WORDS_ONLY) -> Iterator[Tokens]:
    """Hashed tokens of a text column, chunk by chunk, A-Z folded to a-z."""
    for first_row, data, offsets in chunks(column):
        yield _hash_chunk(data, offsets, classes, first_row)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive tokens (none if too short)."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k, factor in enumerate(powers(length)):
        out += hashes[k:k + count] * factor
    return mix(out)
