"""Compact windows (Peng, Wang and Deng, 2023) and duplicate token detection for token sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillsight.llm.arrays import (
    group_start_mask,
    next_smaller,
    previous_smaller,
    concat_ranges,
    to_rank_keys,
    sliding_argmin,
)


class CompactWindows(NamedTuple):
    """Windows in which every span within ``[left, right)`` that contains ``centre`` has the MinHash ``signature``."""

    text: np.ndarray
    signature: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


def sliding_window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start position of every window of ``width`` tokens that fits within a single text."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def window_centres(keys: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the positions of keys that are the minimum of some window. ``keys`` must come from ``to_rank_keys``."""
    centres = sliding_argmin(keys, width).take(starts)
    return centres.compress(group_start_mask(centres))


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> CompactWindows:
    """Return the nodes of each text's Cartesian tree that span at least ``width`` tokens.

    These are the tokens that are the minimum of some window of that width. A node extends to the nearest
    smaller token on each side. Both are its ancestors, so the lower levels of the tree are never built.
    """
    keys = to_rank_keys(hashes)
    centres = window_centres(keys, sliding_window_starts(offsets, width), width)
    text_indices = np.searchsorted(offsets, centres, "right") - 1
    is_group_start = group_start_mask(text_indices)
    text_starts = offsets[text_indices]
    prev_indices = previous_smaller(keys[centres], is_group_start)
    next_indices = next_smaller(keys[centres], is_group_start)
    left = np.where(prev_indices < 0, text_starts, centres[prev_indices] + 1)
    right = np.where(next_indices < 0, offsets[text_indices + 1], centres[next_indices])
    return CompactWindows(
        text_indices,
        hashes[centres].view(np.int64),
        left - text_starts,
        centres - text_starts,
        right - text_starts,
    )


def has_nearby_duplicate(
    tokens: np.ndarray, offsets: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a mask of tokens with a duplicate in the same text, at most ``max_distance`` positions to either side."""
    pairs = np.array(_find_next_occurrences(tokens))
    pairs = pairs[:, pairs[1] - pairs[0] <= max_distance]
    has_duplicate = np.zeros(len(tokens), bool)
    has_duplicate[pairs[:, np.equal(*np.searchsorted(offsets, pairs, "right"))]] = True
    return has_duplicate


def _find_next_occurrences(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of repeated tokens and of their next occurrences, comparing only the lower 32 bits."""
    keys = np.sort(to_rank_keys(tokens.astype(np.uint64) << 32))
    positions = keys.astype(np.uint32)
    duplicate_indices = np.flatnonzero(~group_start_mask(keys >> 32))
    return positions[duplicate_indices - 1], positions[duplicate_indices]
