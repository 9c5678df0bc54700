"""Randomly rotated and shifted Hilbert curves over a vector space (Liao et al., 2001)."""

from dataclasses import dataclass

import numpy as np

from gamelake.llm.support.vectors import normalise_vectors

KEY_BITS = 62
MAX_BITS_PER_AXIS = 10
# Half-width and maximum random shift of each curve's bounding cube, in standard deviations.
AXIS_RANGE = 4.0
MAX_SHIFT = 0.25


@dataclass(frozen=True)
class Curves:
    """Orthogonal ``directions`` and a bounding cube of the projected vectors, for each curve.

    Vectors are augmented with one coordinate so that all have norm ``radius``, and queries are
    scaled to the same norm. On that sphere, the nearest vector has the largest inner product.
    """

    radius: float
    directions: np.ndarray
    centres: np.ndarray
    spread: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        radius: float,
        num_curves: int,
        num_axes: int,
        seed: int,
    ) -> "Curves":
        rng = np.random.default_rng(seed)
        points = _lift_to_unit_sphere(sample, radius)
        directions = np.linalg.qr(
            rng.standard_normal((num_curves, points.shape[1], num_axes))
        ).Q
        projected = points @ directions
        spread = float(projected.std(axis=1).mean()) or 1.0
        centres = projected.mean(axis=1, keepdims=True)
        shifts = rng.uniform(-MAX_SHIFT, MAX_SHIFT, centres.shape)
        return cls(radius, directions, centres + spread * shifts, spread)

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert index on each curve."""
        points = _lift_to_unit_sphere(
            np.where(is_query[:, None], 0, vectors), self.radius
        )
        points[is_query] = np.pad(
            normalise_vectors(vectors[is_query]), ((0, 0), (0, 1))
        )
        bits = min(KEY_BITS // self.directions.shape[2], MAX_BITS_PER_AXIS)
        keys = []
        for directions, centre in zip(self.directions, self.centres, strict=True):
            cube_coords = 0.5 + (points @ directions - centre) / (
                2 * AXIS_RANGE * self.spread
            )
            cells = np.clip(cube_coords * 2**bits, 0, 2**bits - 1).astype(np.int16)
            keys.append(hilbert_keys(cells, bits))
        return np.stack(keys, axis=1)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell (Skilling, 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= low_mask * is_set | swap_mask
            axis ^= swap_mask
    keys, parity = np.zeros(len(cells), np.int64), 0
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ (axis >> level & 1)
            keys = keys << 1 | parity
    return keys


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
