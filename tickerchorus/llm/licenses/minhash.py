"""MinHash LSH index for retrieving the candidate templates of each text window."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from tickerchorus.llm import batches

ROWS_PER_BAND = 2


def required_band_count(similarity: float, miss_probability: float) -> int:
    """Return the bands needed for a false negative rate of at most ``miss_probability`` at this Jaccard similarity."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**ROWS_PER_BAND))
    )


class BandIndex:
    """LSH band index over templates, each given as an array of shingles. Template indices start at 0."""

    def __init__(self, templates: Sequence[np.ndarray], num_bands: int):
        self._seeds = batches.mix64(np.arange(1, num_bands * ROWS_PER_BAND + 1))
        keys = np.concatenate(
            [self._band_keys(shingles[None]).ravel() for shingles in templates]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._templates = order // num_bands

    def candidates(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window index, template index) pairs that collide in at least one band."""
        keys = self._band_keys(windows)
        starts, stops = (
            np.searchsorted(self._keys, keys.ravel(), side)
            for side in ("left", "right")
        )
        window_indices = np.repeat(
            np.arange(keys.size) // keys.shape[1], stops - starts
        )
        template_indices = self._templates[
            batches.concatenated_ranges(starts, stops - starts)
        ]
        return np.divmod(np.unique(window_indices << 32 | template_indices), 1 << 32)

    def _band_keys(self, shingle_sets: np.ndarray) -> np.ndarray:
        """Compute one key per band for each row of shingles."""
        signatures = np.full(
            (len(shingle_sets), len(self._seeds)), 2**64 - 1, np.uint64
        )
        for shingles in batches.mix64(shingle_sets).T:
            np.minimum(
                signatures,
                batches.mix64(shingles[:, None] ^ self._seeds),
                out=signatures,
            )
        return (
            batches.mix64(signatures)
            .reshape(len(shingle_sets), -1, ROWS_PER_BAND)
            .sum(axis=2)
        )
