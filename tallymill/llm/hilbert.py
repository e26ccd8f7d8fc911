"""Compute locality-preserving sort keys using shifted Hilbert curves over projected vectors."""

from dataclasses import dataclass

import numpy as np

# A key has _AXES * _BITS bits, so it fits in a signed 64-bit integer.
_AXES, _BITS = 12, 5
# Maximum grid shift along an axis, as a fraction of the data range.
_SHIFT = 0.3


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index for each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_reflect = (axis >> level & 1).astype(bool)
            swap_mask = np.where(should_reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_reflect, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are a Gray code, so XOR each with the previous decoded bit.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@dataclass(frozen=True)
class Curve:
    """A Hilbert curve ordering on a shifted grid over a low-dimensional projection."""

    centre: np.ndarray
    projection: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> "Curve":
        """Fit a curve on random orthogonal axes biased towards the high-variance directions of `sample`."""
        centre = sample.mean(axis=0)
        centred = sample - centre
        axes, _ = np.linalg.qr(centred.T @ rng.normal(size=(len(sample), _AXES)))
        std = np.maximum((centred @ axes).std(axis=0), 1e-12)
        # Limit the rescaling of low-variance axes, or their noise would drive the ordering.
        scale = np.maximum(std, std.max() / 2)
        return cls(centre, axes / scale, rng.uniform(0, _SHIFT, axes.shape[1]))

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return the Hilbert key for each row of `points`."""
        # Map roughly normal coordinates almost uniformly onto 0..1, keeping outliers in range.
        normalised = (1 + np.tanh(0.85 * (points - self.centre) @ self.projection)) / 2
        cells = (normalised + self.shift) / (1 + _SHIFT) * 2**_BITS
        return compute_hilbert_keys(np.minimum(cells, 2**_BITS - 1), _BITS)
