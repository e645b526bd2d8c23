"""Binary quantization of unit vectors to one bit per dimension, with error bounds (RaBitQ; Gao and Long, 2024).

Each vector is randomly rotated and quantized to its signs. Its stored correction *factor* is the inner product of the
rotated vector and the normalized sign vector. The inner product of that sign vector and any other rotated vector,
divided by the factor, is an unbiased estimate of their cosine similarity. The rotation is the only source of
randomness, so the bounds hold for any data.
"""

from functools import lru_cache

import numpy as np

SEED = 20_240_501


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _rotation_matrix(n_dimensions: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_dimensions, n_dimensions))
    )
    return q * np.sign(np.diag(r))


def rotate(unit_vectors: np.ndarray, seed: int = SEED) -> np.ndarray:
    """Apply a uniformly random rotation. Every task derives the same rotation from the seed."""
    return (unit_vectors @ _rotation_matrix(unit_vectors.shape[1], seed)).astype(
        np.float32
    )


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and the correction factor of each rotated vector."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / np.float32(
        np.sqrt(rotated.shape[1])
    )


def estimate_cosines(
    codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Estimate the cosine similarity between each encoded vector (rows) and each rotated vector (columns)."""
    n_dimensions = rotated.shape[1]
    signs = np.unpackbits(codes, axis=1, count=n_dimensions).astype(np.float32) * 2 - 1
    return (signs / (factors[:, None] * np.float32(np.sqrt(n_dimensions)))) @ rotated.T


def cosine_estimate_cutoff(
    factors: np.ndarray, n_dimensions: int, cosine: float | np.ndarray, n_sigmas: float
) -> np.ndarray:
    """Return, for each encoded vector, the estimate below which a true similarity of at least `cosine` is rejected.

    The false negative probability is at most exp(-n_sigmas^2 / 2).
    """
    sigma = (
        np.sqrt(
            np.maximum(1 - factors**2, 0) * (1 - cosine**2) / max(n_dimensions - 1, 1)
        )
        / factors
    )
    # The constant allows for float32 rounding error.
    return cosine - n_sigmas * sigma - 1e-4
