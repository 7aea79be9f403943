"""Set similarity join between two blocks of sets, using the PPJoin+ filters (Xiao et al., 2008).

A set is represented by its size and its tokens in ascending order. Tokens unique to one set are omitted. They
would sort first, so they shorten the prefix but never contribute to an overlap.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tillsight.llm.arrays import offsets_to_group_ids

VERIFY_BATCH_BYTES = 1 << 22


class SetBlock(NamedTuple):
    """Sets in CSR layout. The tokens of set ``i`` are ``tokens[offsets[i]:offsets[i + 1]]``."""

    sizes: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray


def find_similar_pairs(
    left: SetBlock, right: SetBlock, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``left`` and ``right`` indices of the pairs whose Jaccard similarity is at least ``threshold``.

    In a self-join (``left is right``), each pair is returned once and self-pairs are excluded.
    """
    numerator, denominator = threshold.as_integer_ratio()
    i, j, max_overlap = _prefix_candidates(left, right, threshold)
    min_size = np.minimum(left.sizes[i], right.sizes[j])
    max_size = np.maximum(left.sizes[i], right.sizes[j])
    min_overlap = -(-numerator * (min_size + max_size) // (numerator + denominator))
    mask = (denominator * min_size >= numerator * max_size) & (
        max_overlap >= min_overlap
    )
    i = i[mask]
    j = j[mask]
    min_overlap = min_overlap[mask]
    mask = _suffix_bound(left, right, i, j) >= min_overlap
    i = i[mask]
    j = j[mask]
    min_overlap = min_overlap[mask]
    mask = _count_overlaps(left, right, i, j) >= min_overlap
    return i[mask], j[mask]


def _prefix_candidates(
    left: SetBlock, right: SetBlock, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate pairs whose prefixes intersect, with the positional upper bound on their overlap.

    Any common token that is not in both prefixes must come after the prefix that ends first.
    """
    left_prefix = _prefixes(left, threshold)
    right_prefix = _prefixes(right, threshold)
    left_matrix, right_matrix = _membership_matrices(left_prefix, right_prefix)
    prefix_overlap = left_matrix.astype(np.float32) @ right_matrix.astype(np.float32).T
    i, j = np.nonzero(np.triu(prefix_overlap, 1) if left is right else prefix_overlap)
    left_last, right_last = (
        prefix.tokens[prefix.offsets[1:] - 1] for prefix in (left_prefix, right_prefix)
    )
    left_ends_first = left_last[i] < right_last[j]
    left_suffix_len = np.diff(left.offsets - left_prefix.offsets)
    right_suffix_len = np.diff(right.offsets - right_prefix.offsets)
    return (
        i,
        j,
        prefix_overlap[i, j].astype(np.int64)
        + np.where(left_ends_first, left_suffix_len[i], right_suffix_len[j]),
    )


def _prefixes(block: SetBlock, threshold: Fraction) -> SetBlock:
    """Return each set's prefix, long enough that the remaining tokens alone cannot reach the minimum overlap."""
    min_overlap = -(-threshold.numerator * block.sizes // threshold.denominator)
    set_ids = offsets_to_group_ids(block.offsets)
    in_prefix = (
        block.offsets[set_ids + 1] - np.arange(len(set_ids)) >= min_overlap[set_ids]
    )
    return SetBlock(
        block.sizes,
        block.tokens[in_prefix],
        np.searchsorted(set_ids[in_prefix], np.arange(len(block.offsets))),
    )


def _suffix_bound(
    left: SetBlock, right: SetBlock, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Bound the overlap by splitting both sets at the left set's median token and summing each side's smaller count."""
    left_count = np.diff(left.offsets)
    right_count = np.diff(right.offsets)
    pivots = left.tokens[left.offsets[:-1] + left_count // 2]
    split_points = np.stack(
        [
            np.searchsorted(tokens, pivots)
            for tokens in np.split(right.tokens, right.offsets[1:-1])
        ]
    )
    left_low = left_count[i] // 2
    right_low = split_points[j, i]
    return np.minimum(left_low, right_low) + np.minimum(
        left_count[i] - left_low, right_count[j] - right_low
    )


def _count_overlaps(
    left: SetBlock, right: SetBlock, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute the exact overlap of each pair using bitsets."""
    left_bits, right_bits = (
        np.packbits(matrix, axis=1).view(np.uint64)
        for matrix in _membership_matrices(left, right)
    )
    batches = np.array_split(
        np.arange(len(i)), len(i) * left_bits[0].nbytes // VERIFY_BATCH_BYTES + 1
    )
    intersections = (left_bits[i[batch]] & right_bits[j[batch]] for batch in batches)
    return np.concatenate(
        [np.bitwise_count(bits).sum(1, np.int64) for bits in intersections]
    )


def _membership_matrices(left: SetBlock, right: SetBlock) -> list[np.ndarray]:
    """Build each block's set-by-token membership matrix over their common tokens, padded to whole 64-bit words."""
    common_tokens = np.intersect1d(left.tokens, right.tokens)
    matrices = []
    for block in (left, right):
        col_idx = np.searchsorted(common_tokens, block.tokens)
        is_common = np.append(common_tokens, -1)[col_idx] == block.tokens
        matrices.append(
            np.zeros((len(block.sizes), len(common_tokens) // 64 * 64 + 64), bool)
        )
        matrices[-1][
            offsets_to_group_ids(block.offsets)[is_common], col_idx[is_common]
        ] = True
    return matrices


def min_id_per_component(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Map each of the distinct ``ids`` to its connected component's minimum, given edges as indices ``i`` and ``j``."""
    order = np.argsort(ids)
    labels, prev_labels = np.argsort(order), None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels.copy()
        np.minimum.at(labels, i, labels[j])
        np.minimum.at(labels, j, labels[i])
        labels = labels[order[labels]]
    return ids[order[labels]]
