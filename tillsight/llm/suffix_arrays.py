"""Sparse suffix arrays and longest previous factors over segments of UTF-8 text.

A *window* is a byte string of the minimum length that counts as a repeat. Its *anchor* (minimizer) is the
shorter substring with the smallest hash, so equal windows have equal anchors at equal offsets. A *segment* is
the text covered by all consecutive windows that share one anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tillsight.llm.arrays import (
    GOLDEN,
    group_start_mask,
    next_smaller,
    sliding_uint64,
    previous_smaller,
    to_rank_keys,
    sliding_argmin,
)

# This byte never occurs in valid UTF-8.
PADDING = 0xFF


class Segments(NamedTuple):
    """Segments of a batch of texts. ``lead`` is the number of bytes before the anchor."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


class Factors(NamedTuple):
    """The ``length`` bytes at ``position`` in the segments' data also occur at ``source``, earlier in the corpus."""

    position: np.ndarray
    source: np.ndarray
    length: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int, seed: int
) -> Segments:
    """Group consecutive windows that share an anchor into segments. Texts must be at least one window long."""
    hashes = _string_hashes(data, anchor_bytes, seed)
    anchors = sliding_argmin(to_rank_keys(hashes), window - anchor_bytes + 1)
    limits = offsets[1:] - window + 1
    is_boundary = np.append(group_start_mask(anchors), True)
    is_boundary[offsets[:-1]] = is_boundary[limits] = True
    boundaries = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < limits[text_idx]
    text_idx = text_idx[in_bounds]
    start = boundaries[:-1][in_bounds]
    stop = boundaries[1:][in_bounds]
    anchor_pos = anchors[start]
    return Segments(
        text_idx,
        start - offsets[text_idx],
        stop - start + window - 1,
        anchor_pos - start,
        hashes[anchor_pos].view(np.int64),
    )


def _string_hashes(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position, using prefix doubling."""

    def mix_bits(values: np.ndarray) -> np.ndarray:
        values = values * GOLDEN
        values ^= values >> 29
        return values

    hashes, prefix_len = (
        (sliding_uint64(data)[:-7], 8) if length >= 8 else (data.astype(np.uint64), 1)
    )
    hashes = hashes + np.uint64(seed)
    while prefix_len < length:
        step = min(prefix_len, length - prefix_len)
        hashes = mix_bits(hashes[:-step]) + hashes[step:]
        prefix_len = prefix_len + step
    return mix_bits(hashes) * GOLDEN


def longest_previous_factors(
    data: np.ndarray,
    offsets: np.ndarray,
    lead: np.ndarray,
    bucket: np.ndarray,
    corpus_rank: np.ndarray,
    window: int,
) -> Factors:
    """Find factors that together cover every window that also occurs in an earlier segment of the same bucket.

    ``corpus_rank`` orders the segments by corpus position. Among all earlier suffixes, the one with the longest
    common prefix (LCP) with a suffix is the nearest before or after it in suffix order (Crochemore and Ilie, 2008).
    """
    anchors = offsets[:-1] + lead
    segment, distance = _candidate_suffixes(data, anchors, lead, bucket)
    positions = anchors[segment] - distance
    lengths = offsets[segment + 1] - positions
    segment, distance, positions, lengths = (
        column[lengths >= window] for column in (segment, distance, positions, lengths)
    )

    suffixes = _SortedStrings(
        data, positions, lengths, bucket[segment] * window + distance
    )
    segment_ranks = corpus_rank[segment[suffixes.order]]
    is_group_start = suffixes.neighbour_prefixes() < window
    source, max_lcp = np.zeros((2, len(segment_ranks)), np.int64)
    for nearest in (
        previous_smaller(segment_ranks, is_group_start),
        next_smaller(segment_ranks, is_group_start),
    ):
        rank = np.flatnonzero(nearest >= 0)
        lcp = suffixes.common_prefixes(rank, nearest[rank])
        is_longer = lcp > max_lcp[rank]
        source[rank[is_longer]], max_lcp[rank[is_longer]] = (
            nearest[rank[is_longer]],
            lcp[is_longer],
        )
    positions, has_match = positions[suffixes.order], max_lcp > 0
    return Factors(
        positions[has_match], positions[source[has_match]], max_lcp[has_match]
    )


def _candidate_suffixes(
    data: np.ndarray, anchors: np.ndarray, lead: np.ndarray, bucket: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate suffixes to sort, each as a segment index and a distance before its anchor.

    A longest match starts where two segments, read backwards from their anchors, first differ. With those
    reversed prefixes sorted, such distances are the running minimums of the LCP array on either side of a segment.
    """
    reversed_prefixes = _SortedStrings(data[::-1], len(data) - anchors, lead, bucket)
    lcp = np.append(reversed_prefixes.neighbour_prefixes(), -1)
    no_groups = np.zeros(len(lcp), bool)
    width = int(lead.max()) + 1
    candidates = []
    for side, nearest_smaller in enumerate(
        [previous_smaller(lcp, no_groups), next_smaller(lcp, no_groups)]
    ):
        segment = reversed_prefixes.order
        lcp_idx = np.arange(len(anchors)) + side
        while len(lcp_idx):
            segment = segment[lcp[lcp_idx] >= 0]
            lcp_idx = lcp_idx[lcp[lcp_idx] >= 0]
            candidates.append(segment * width + lcp[lcp_idx])
            lcp_idx = nearest_smaller[lcp_idx]
    packed_keys = np.sort(np.concatenate(candidates))
    return np.divmod(packed_keys[group_start_mask(packed_keys)], width)


class _SortedStrings:
    """Slices of data, sorted within their groups. ``order`` is their suffix array."""

    GROUP_BYTES = 8

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        groups: np.ndarray,
    ) -> None:
        width = int(lengths.max(initial=0)) + 1
        padding = np.full(width, PADDING, np.uint8)
        rows = sliding_window_view(np.concatenate([data, padding]), width)[starts]
        rows |= sliding_window_view(
            np.concatenate([np.zeros(width, np.uint8), padding]), width
        )[width - lengths]
        rows = np.hstack(
            [groups.astype(">u8").view(np.uint8).reshape(-1, self.GROUP_BYTES), rows]
        )
        strings = pa.Array.from_buffers(
            pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.ravel())]
        )
        self.order = pc.sort_indices(strings).to_numpy().astype(np.int64)
        self._rows, self._lengths = rows[self.order], lengths[self.order]

    def common_prefixes(
        self, ranks: np.ndarray | slice, other_ranks: np.ndarray | slice
    ) -> np.ndarray:
        """Return the common prefix length in bytes for each pair of ranks, or -1 if their groups differ."""
        mismatches = self._rows[ranks] != self._rows[other_ranks]
        mismatches[:, -1] = True
        min_lengths = np.minimum(self._lengths[ranks], self._lengths[other_ranks])
        return np.clip(mismatches.argmax(1) - self.GROUP_BYTES, -1, min_lengths)

    def neighbour_prefixes(self) -> np.ndarray:
        """Return the longest-common-prefix (LCP) array, comparing each string with its predecessor."""
        return np.append(-1, self.common_prefixes(slice(1, None), slice(None, -1)))[
            : len(self.order)
        ]
