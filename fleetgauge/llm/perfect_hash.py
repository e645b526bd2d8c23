"""Minimal perfect hashing of 64-bit keys using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into buckets of about two keys each. Each bucket stores a *pilot*: a seed that hashes its keys to free
slots or, for a single-key bucket, the bitwise complement of the slot. `n` keys map to exactly the slots 0 to `n` - 1,
and each lookup reads one pilot.
"""

import numpy as np

PILOT_TYPE = np.dtype("<i4")

# Seeds for the pilot-independent hashes. Pilots used as seeds are non-negative, so they never collide with these.
BUCKET_SEED = -1
FINGERPRINT_SEED = -2
PART_SEED = -3


def splitmix64(keys: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
    """Hash integer keys with SplitMix64, using its standard constants. Collision-free for a given seed."""
    state = keys.astype(np.uint64) + np.atleast_1d(seeds).astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return state ^ state >> 31


def hash_to_range(
    keys: np.ndarray, seeds: np.ndarray | int, range_size: int
) -> np.ndarray:
    return (splitmix64(keys, seeds) % np.uint64(range_size)).astype(np.int64)


def n_buckets(n_keys: int) -> int:
    return n_keys // 2 + 1


def bucket_of(keys: np.ndarray, n_keys: int) -> np.ndarray:
    return hash_to_range(keys, BUCKET_SEED, n_buckets(n_keys))


def slot_of(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. An unknown key maps to another key's slot."""
    return np.where(pilots < 0, ~pilots, hash_to_range(keys, pilots, n_keys))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find each bucket's pilot for distinct keys. The largest buckets are placed first, while most slots are free."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("The keys of a perfect hash must be distinct")
    buckets = bucket_of(keys, len(keys))
    sizes = np.bincount(buckets, minlength=n_buckets(len(keys)))
    keys_by_bucket = keys[np.argsort(buckets)]
    starts = np.cumsum(sizes) - sizes
    pilots = np.zeros(len(sizes), PILOT_TYPE)
    occupied = np.zeros(len(keys), bool)
    for size in range(sizes.max(), 1, -1):
        pending, pilot = np.flatnonzero(sizes == size), 0
        while len(pending):
            slots = hash_to_range(
                keys_by_bucket[starts[pending, None] + np.arange(size)],
                pilot,
                len(keys),
            )
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            collision_free = (
                ~occupied[slots] & (slot_counts[inverse].reshape(slots.shape) == 1)
            ).all(axis=1)
            occupied[slots[collision_free]], pilots[pending[collision_free]] = (
                True,
                pilot,
            )
            pending = pending[~collision_free]
            pilot = pilot + 1
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
