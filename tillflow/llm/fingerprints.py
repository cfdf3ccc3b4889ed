"""Short fingerprints of texts whose agreement estimates how alike the texts are.

One pass hashes each five-word shingle once: its high bits choose one of 512
bins and each bin keeps its least hash.  Bins that stay empty borrow from a
filled bin that a hash of their own number chooses, alike for every text.  Of each
bin the four low bits are kept, as one hex digit.  Two texts then agree on a bin
with chance ``s + (1 - s) / 16`` for similarity ``s``, which :func:`likeness` undoes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tillflow.llm.text import mix, shingle_hashes, slices, word_hashes

BINS = 512
SHINGLE_WORDS = 5
_BIN_SHIFT = np.uint64(64 - 9)
_EMPTY = np.uint64(2**64 - 1)
_PROBES = 64
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def least_in_bins(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Least hash per row and bin; empty bins are filled from others of their row."""
    bins = np.full((len(rows) - 1) * BINS, _EMPTY)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    np.minimum.at(bins, row * BINS + (hashes >> _BIN_SHIFT).astype(np.int64), hashes)
    bins = bins.reshape(-1, BINS)
    filled = bins != _EMPTY
    at, to = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for probe in range(1, _PROBES + 1):
        source = (mix((to * 4096 + probe).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)
        hit = filled[at, source]
        bins[at[hit], to[hit]] = bins[at[hit], source[hit]]
        at, to = at[~hit], to[~hit]
    if len(at):  # rows of few shingles: the next filled bin after the last one probed
        rows_left, which = np.unique(at, return_inverse=True)
        places = np.where(np.tile(filled[rows_left], 2), np.arange(2 * BINS), 2 * BINS)
        after = np.minimum.accumulate(places[:, ::-1], axis=1)[:, ::-1]
        start = (mix((to * 4096).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)
        bins[at, to] = bins[at, after[which, start] % BINS]
    return bins


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of a whole text: 512 hex digits, or an empty string where there are no words.

    Equal texts have equal fingerprints.  Null counts as an empty text; a text of
    fewer than five words is one shingle.
    """
    made = []
    for _, part in slices(texts):
        hashes, rows = shingle_hashes(*word_hashes(part), SHINGLE_WORDS)
        digits = _HEX[(least_in_bins(hashes, rows) & np.uint64(15)).astype(np.int64)]
        ends = np.concatenate(([0], np.cumsum(np.diff(rows) > 0) * BINS)).astype(np.int32)
        kept = digits[np.diff(rows) > 0].tobytes()
        made.append(pa.StringArray.from_buffers(len(part), pa.py_buffer(ends.tobytes()), pa.py_buffer(kept)))
    return pa.concat_arrays(made) if made else pa.array([], pa.string())


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated Jaccard similarity, 0 to 1, of the shingles behind two fingerprints.

    Two texts without words are alike (1); one without words is unlike any other
    (0).  Null if a fingerprint is null.
    """
    sides = [x.to_numpy(zero_copy_only=False) for x in (left, right)]
    known = np.array([a is not None and b is not None for a, b in zip(*sides)], bool)
    both = np.array([bool(a) and bool(b) for a, b in zip(*sides)], bool)
    out = np.array([a == b for a, b in zip(*sides)], float)
    if both.any():
        digits = [np.frombuffer("".join(x[both]).encode(), np.uint8).reshape(-1, BINS) for x in sides]
        out[both] = np.clip(((digits[0] == digits[1]).mean(axis=1) * 16 - 1) / 15, 0, 1)
    return pa.array(out, mask=~known)
