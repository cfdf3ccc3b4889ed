"""MinHash bands: keys that similar sets share and different sets don't."""

from __future__ import annotations

import math

import numpy as np

from tillflow.llm.text import mix


def bands_needed(similarity: float, rows: int, missed: float) -> int:
    """Bands of ``rows`` minima each, so that sets as similar as ``similarity`` share none with chance ``missed`` at most."""
    return math.ceil(math.log(missed) / math.log1p(-(similarity**rows)))


def band_keys(sets: np.ndarray, rows: np.ndarray, bands: int, per_band: int) -> np.ndarray:
    """One 64-bit key per band for every set; the sets given must not be empty."""
    keys = np.zeros((len(rows) - 1, bands), np.uint64)
    if not len(keys):
        return keys
    seeds = mix(np.arange(1, 2 * bands * per_band + 1, dtype=np.uint64)).reshape(-1, 2)
    for i, (flip, factor) in enumerate(seeds):
        band = i // per_band
        least = np.minimum.reduceat((sets ^ flip) * (factor | np.uint64(1)), rows[:-1])
        keys[:, band] = mix(keys[:, band] + least + np.uint64(band + 1))
    return keys
