"""Hilbert curve sort keys over multiple randomly projected and shifted copies of a vector space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CURVE_DIMENSIONS = 20
BITS_PER_DIMENSION = 6
# Maximum grid shift along an axis, as a fraction of the vectors.
MAX_SHIFT = 0.2
# A logistic function with this slope approximates the standard normal CDF.
_LOGISTIC_SLOPE = 1.702


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, as bytes that sort in curve order.

    Based on Skilling, "Programming the Hilbert curve" (2004). Coordinates must fit in eight bits.
    """
    axes = coords.T.astype(np.uint8, order="C")
    levels = [(bit, (1 << bit) - 1) for bit in range(bits - 1, 0, -1)]
    for bit, low_mask in levels:
        for axis in axes:
            invert_mask = (axis >> bit & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    last_axis = axes[-1].copy()
    for bit, low_mask in levels:
        axes ^= (last_axis >> bit & 1) * low_mask
    return np.packbits(
        np.concatenate([axes >> bit & 1 for bit in reversed(range(bits))]), axis=0
    ).T


@dataclass(frozen=True)
class HilbertCurves:
    """Randomised Hilbert curves. Neighbours split by a grid boundary on one are likely to be close on another."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> HilbertCurves:
        """Generate random orthogonal axes per curve, scaled so that a sample of unit vectors fills the grid evenly."""
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        num_axes = min(CURVE_DIMENSIONS, dimensions)
        projections = np.linalg.qr(
            rng.standard_normal((num_curves, dimensions, num_axes))
        )[0]
        std = np.maximum((sample @ projections).std(axis=1, keepdims=True), 1e-9)
        return cls(
            sample.mean(axis=0),
            projections / std,
            rng.uniform(0, MAX_SHIFT, (num_curves, num_axes)),
        )

    @property
    def key_bytes(self) -> int:
        return -(-self.shifts.shape[1] * BITS_PER_DIMENSION // 8)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's Hilbert keys, concatenated across all curves."""
        centred, keys = vectors - self.centre, []
        for projection, shift in zip(self.projections, self.shifts, strict=True):
            cdf_values = (1 + np.tanh(_LOGISTIC_SLOPE / 2 * centred @ projection)) / 2
            keys.append(
                hilbert_keys(
                    np.floor(
                        (cdf_values + shift) / (1 + MAX_SHIFT) * 2**BITS_PER_DIMENSION
                    ),
                    BITS_PER_DIMENSION,
                )
            )
        return np.concatenate(keys, axis=1)
