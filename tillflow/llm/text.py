"""Words and word shingles of whole Arrow batches, hashed with numpy.

Words are runs of characters other than ASCII white space; ASCII capitals are
folded.  All functions work on whole texts of any length; memory follows the
slice of rows given to them, see :func:`slices`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at once; a single longer text is hashed whole.
SLICE_BYTES = 1 << 19

_STEP = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_of_step(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        made = []
        for base in (_STEP, _STEP_INVERSE):
            row = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            row[0] = 1
            made.append(np.cumprod(row))
        if n > 4 * SLICE_BYTES:  # one very long text: don't keep its tables
            return made[0], made[1]
        _powers = made[0], made[1]
    return _powers


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES, most_rows: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text array into (first row, rows), each within both limits or one row; null texts become empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        done = ends[row - 1] if row else 0
        stop = min(row + most_rows, max(row + 1, int(np.searchsorted(ends, done + most_bytes, "right"))))
        yield row, texts.slice(row, stop - row)
        row = stop


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (large strings without nulls), and where each text starts, with the end."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes of all texts, byte start and end of each word in them, and each row's first word."""
    data, bounds = bytes_of(texts)
    data = data | (((data - np.uint8(65)) < 26).astype(np.uint8) << np.uint8(5))
    inside = ~((data == 32) | ((data - np.uint8(9)) < 5))
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    return data, starts, ends, np.searchsorted(starts, bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes."""
    up, down = _powers_of_step(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word in order, and the bounds of each row's words."""
    data, starts, ends, rows = word_spans(texts)
    return hash_spans(data, starts, ends), rows


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words; a shorter row gives its whole sequence as one, an empty row none."""
    counts = np.diff(rows)
    left = np.repeat(rows[1:], counts) - np.arange(rows[0], rows[-1])
    total = np.zeros(len(words), np.uint64)
    for i in range(size):
        part = words[i:] * np.uint64(pow(_STEP, i + 1, 1 << 64))
        total[: len(part)] += np.where(left[: len(part)] > i, part, np.uint64(0))
    whole = np.zeros(len(words), bool)
    whole[rows[:-1][counts > 0]] = True
    kept = (left >= size) | (whole & (left < size))
    return mix(total[kept]), np.concatenate(([0], np.cumsum(kept)))[rows]


def counted_sorted(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's hashes sorted, without repeats, how often each occurs in the row, and the rows' bounds."""
    hashes = hashes.copy()
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[rows[:-1][np.diff(rows) > 0]] = True
    return hashes[new], np.diff(np.flatnonzero(np.append(new, True))), np.concatenate(([0], np.cumsum(new)))[rows]


def distinct_sorted(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's hashes sorted, without repeats."""
    distinct, _, bounds = counted_sorted(hashes, rows)
    return distinct, bounds


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every row, and their bounds."""
    return distinct_sorted(*shingle_hashes(*word_hashes(texts), size))
