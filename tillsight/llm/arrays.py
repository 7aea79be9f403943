"""Vectorised building blocks for the code that runs inside tasks."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MIXER, SECOND_MIXER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> 30)) * FIRST_MIXER
    values = (values ^ (values >> 27)) * SECOND_MIXER
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one little-endian number, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The bounds of consecutive groups with the given sizes."""
    offsets = np.empty(len(counts) + 1, np.int64)
    offsets[0], offsets[1:] = 0, counts
    return offsets.cumsum(out=offsets)


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """The group of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each pair, end to end."""
    offsets = counts_to_offsets(counts)
    positions = np.repeat(starts - offsets[:-1], counts)
    positions += np.arange(offsets[-1])
    return positions


def group_start_mask(*keys: np.ndarray) -> np.ndarray:
    """True where any key differs from the element before."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of true values starts and ends."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def coverage_depth(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """How many of the spans ``[start, end)`` hold each position below ``size``."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    )[:size]


def to_rank_keys(hashes: np.ndarray) -> np.ndarray:
    """Distinct keys that order hashes by their upper half, then by position. The lower half is the position."""
    return (hashes & ~LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)


def sliding_argmin(keys: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``ranked`` keys, the position of the smallest."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        keys = np.minimum(keys[:-step], keys[step:])
        reach = reach + step
    return (keys & LOW_32_MASK).view(np.int64)


def previous_smaller(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The nearest earlier element with a smaller value, or -1. No search leaves the groups that ``starts`` marks."""
    nearest = np.where(starts, -1, np.arange(len(values)) - 1)
    searching = np.flatnonzero(nearest >= 0)
    while len(searching := searching[values[nearest[searching]] >= values[searching]]):
        nearest[searching] = nearest[nearest[searching]]
        searching = searching[nearest[searching] >= 0]
    return nearest


def next_smaller(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Like ``previous_smaller``, looking forward."""
    mirrored = previous_smaller(values[::-1], np.roll(starts, -1)[::-1])[::-1]
    return np.where(mirrored < 0, -1, len(values) - 1 - mirrored)
