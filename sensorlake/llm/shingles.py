"""Word and shingle hashing over Arrow text columns, vectorised per block of documents.

Words are the runs of bytes between ASCII white space (space, tab to carriage
return) after lower-casing A-Z.  Word and shingle values are 64-bit hashes;
equal word sequences always have equal hashes.  Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
WORDS_PER_SHINGLE = 5

_U = np.uint64
_WORD_BASE = _U(0x9E3779B97F4A7C15 | 1)
_WORD_BASE_INVERSE = _U(pow(int(_WORD_BASE), -1, 1 << 64))
_SHINGLE_BASE = _U(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective finaliser (splitmix64): spreads every input bit over the output."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def _byte_values() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += _U(32)
    return mix(folded + _U(1))


_BYTE_VALUES = _byte_values()
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# ASCII letters and digits, and every byte of a character beyond ASCII.
LETTER = np.zeros(256, bool)
LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text (UTF-8) or binary column and the start offset of each row (one more than rows)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def row_blocks(starts: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``block_bytes``; a longer text is a block of its own."""
    row, rows = 0, len(starts) - 1
    while row < rows:
        stop = int(np.searchsorted(starts, starts[row] + block_bytes, "right")) - 1
        stop = min(rows, max(row + 1, stop))
        yield row, stop
        row = stop


def word_bounds(inside: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every run of ``inside`` bytes; no run crosses a row start."""
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = starts[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    begins[edges], ends[edges - 1] = inside[edges], inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(
    data: np.ndarray, starts: np.ndarray, letters_only: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, and the first word of each row (one more than rows).

    With ``letters_only`` punctuation separates words too.
    """
    first, last = word_bounds(LETTER[data] if letters_only else ~_SPACE[data], starts)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_WORD_BASE, len(data)), out=total[1:])
    hashes = mix((total[last] - total[first]) * powers(_WORD_BASE_INVERSE, len(data) + 1)[first])
    return hashes, first, last, np.searchsorted(first, starts)


def shingle_sets(
    data: np.ndarray, starts: np.ndarray, size: int = WORDS_PER_SHINGLE
) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row.

    A row with fewer than ``size`` words has its whole sequence as its one
    shingle; a row without words has none.
    """
    hashes, _, _, rows = word_hashes(data, starts)
    n = len(hashes) - size + 1
    joined = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        joined = joined * _SHINGLE_BASE + hashes[k : k + n]
    joined = mix(joined)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= size:
            values = np.sort(joined[a : b - size + 1])
            keep = np.ones(len(values), bool)
            np.not_equal(values[1:], values[:-1], out=keep[1:])
            yield values[keep]
        elif b > a:
            whole = b - a
            for value in hashes[a:b].tolist():
                whole = (whole * int(_SHINGLE_BASE) + value) % (1 << 64)
            yield mix(np.array([whole], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def text_sets(column: pa.Array, size: int = WORDS_PER_SHINGLE) -> Iterator[np.ndarray]:
    """:func:`shingle_sets` of a whole text column, block by block."""
    data, starts = text_bytes(column)
    for a, b in row_blocks(starts):
        yield from shingle_sets(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], size)
