"""Exact similarity search over passages in compact windows that share a signature.

Every passage in such a window contains the window's minimum token, and so does every match. A window's matches
therefore form one contiguous span, and a passage only needs to be searched while it could extend that span.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillsight.llm.arrays import (
    LOW_32_MASK,
    group_start_mask,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    to_rank_keys,
    sliding_argmin,
)

EARLIER, LATER = 1, -1
SKETCH_WORDS = 2
FILTER_BATCH_PAIRS = 1 << 17
VERIFY_BATCH_PAIRS = 1 << 12
# Few matches have more than this many unshared tokens to trim from either end.
USUAL_TRIM = 5
# Up to this many candidates, a linear scan of sketches is cheaper than an index lookup.
SCANNED_PARTNERS = 256
# Filter tolerance, so that floating-point rounding never drops a valid pair.
EPSILON = 1e-9


def find_similar_spans(
    tokens: np.ndarray,
    offsets: np.ndarray,
    group_ids: np.ndarray,
    corpus_starts: np.ndarray,
    width: int,
    gap: int,
    threshold: float,
) -> np.ndarray:
    """Find similar spans among the windows of each group.

    Windows are given as 32-bit tokens and begin at ``corpus_starts``. A group's windows must be contiguous.
    Two passages of ``width`` tokens match if they start at least ``gap`` positions apart and their token sets have
    a Jaccard similarity of at least ``threshold``. Each is trimmed to begin and end with a shared token.

    Returns corpus positions in four rows: the start and end of the later span, then of the earlier span. Coverage
    is the same as if every matching pair were returned, both for the later spans alone and for both sides combined.
    """
    search = _PassageSearch(
        tokens, offsets, group_ids, corpus_starts, width, gap, threshold
    )
    backward = search.run(EARLIER)
    search.cover(*backward[2:])
    spans = np.hstack([backward, search.run(LATER)[[2, 3, 0, 1]]])
    spans = spans[:, np.lexsort(search.window[spans[::2]])]
    pair_starts = np.flatnonzero(group_start_mask(*search.window[spans[::2]]))
    starts = search.place[np.minimum.reduceat(spans[::2], pair_starts, axis=1)]
    ends = search.place[np.maximum.reduceat(spans[1::2], pair_starts, axis=1)] + 1
    return np.array([starts[0], ends[0], starts[1], ends[1]])


class _PassageSearch:
    """Search state for matching query passages against target passages.

    A passage is identified by its first token position, and a span by its first and last token positions.
    For each direction, ``since`` holds each token's first occurrence and ``is_shared`` flags repeat occurrences.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        group_ids: np.ndarray,
        corpus_starts: np.ndarray,
        width: int,
        gap: int,
        threshold: float,
    ) -> None:
        self.group = np.repeat(group_ids, np.diff(offsets))
        self.width = width
        self.gap = gap
        self.threshold = threshold
        self.window = offsets_to_group_ids(offsets)
        self.place = concat_ranges(corpus_starts, np.diff(offsets))
        self.first = offsets[:-1]
        self.last = offsets[1:] - width
        self.passages = concat_ranges(self.first, self.last - self.first + 1)
        keys = np.sort(to_rank_keys(tokens.astype(np.uint64) << 32))
        order = (keys & LOW_32_MASK).view(np.int64)
        is_new = group_start_mask(keys >> 32, self.group[order])
        starts = np.flatnonzero(is_new)
        self.frequency = np.diff(starts, append=len(order))
        self.ids = np.empty_like(order)
        prev_end = np.zeros_like(order)
        self.ids[order] = np.repeat(np.arange(len(starts)), self.frequency)
        prev_end[order[1:]] = (order[:-1] + 1) * ~is_new[1:]
        # Only a token's first occurrence in a passage counts: in passages starting from here up to its position.
        self.counted_from = np.maximum(
            prev_end, np.arange(1 - width, len(order) + 1 - width)
        )
        self.size = (
            np.cumsum(np.bincount(self.counted_from, minlength=len(order)) - 1) + 1
        )
        self.rows = sliding_window_view(self.ids.astype(np.int32), width)
        self.sketches = _build_bit_sketches(tokens, width)
        self.low = np.full(len(group_ids), len(tokens))
        self.high = np.full(len(group_ids), -1)
        positions = self.place[order]
        self.since = {
            EARLIER: np.minimum.reduceat(positions, starts),
            LATER: -np.maximum.reduceat(positions, starts),
        }
        self.is_shared = {
            sign: first_seen[self.ids] < sign * self.place
            for sign, first_seen in self.since.items()
        }
        self.n_before = {
            sign: counts_to_offsets(is_shared)
            for sign, is_shared in self.is_shared.items()
        }
        self.n_shared = {
            sign: (n[width:] - n[:-width]).take(self.passages)
            for sign, n in self.n_before.items()
        }
        self.passage_size = self.size.take(self.passages)
        self.group_offsets = counts_to_offsets(self.last - self.first + 1)[
            np.append(group_start_mask(group_ids), True)
        ]

    def cover(self, low: np.ndarray, high: np.ndarray) -> None:
        np.minimum.at(self.low, self.window[low], low)
        np.maximum.at(self.high, self.window[high], high)

    def widens(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        window = self.window.take(low)
        return (low < self.low.take(window)) | (high > self.high.take(window))

    def run(self, direction: int) -> np.ndarray:
        """Extend each window's span as far as matches in ``direction`` allow. Return the query and target spans."""
        scan_pos = direction * self.place
        first_seen = self.since[direction]
        is_target = self._viable(-direction, self._viable(direction, True))
        targets = self.passages[is_target]
        queries = self.passages[self._viable(direction, is_target)]
        shared = np.flatnonzero(self.is_shared[direction])
        n_before = self.n_before[direction]
        self.direction, self.found = direction, [np.zeros((4, 0), np.int64)]

        def can_extend(passages: np.ndarray) -> np.ndarray:
            return self.widens(
                shared.take(n_before[passages]),
                shared.take(n_before[self.width :].take(passages) - 1),
            )

        if len(queries := queries[can_extend(queries)]):
            seed_queries, seed_targets = self._plausible(
                queries, self._guesses(queries, scan_pos, first_seen)
            )
            is_outer = self._is_outer(seed_queries)
            self._verify(seed_queries[is_outer], seed_targets[is_outer])
        if not len(queries := queries[can_extend(queries)]) or not len(
            candidates := self._hopeful(queries, targets)
        ):
            return self._spans()

        keys, bounds, postings = self._index(candidates, targets)
        is_candidate = np.bincount(candidates, minlength=len(scan_pos)) > 0
        while is_candidate[queries := queries[can_extend(queries)]].any():
            # If a window's outermost passages match, the passages between them cannot extend the span.
            is_outer = self._is_outer(queries)
            active = queries[is_outer & is_candidate[queries]]
            queries = queries[~is_outer]
            step = self.width
            if not len(active):
                continue
            active, cursor, stop = self._probes(
                active, scan_pos, first_seen, keys, bounds
            )
            while (is_active := (cursor < stop) & can_extend(active)).any():
                active = active[is_active]
                cursor = cursor[is_active]
                stop = stop[is_active]
                counts = np.minimum(stop - cursor, step)
                for batch in _split_probes(counts, self.window[active]):
                    pairs = (
                        np.repeat(active[batch], counts[batch]),
                        postings[concat_ranges(cursor[batch], counts[batch])],
                    )
                    self._verify(*self._plausible(*pairs))
                cursor = cursor + counts
                step = min(4 * step, FILTER_BATCH_PAIRS // self.width + 1)
        return self._spans()

    def _is_outer(self, passages: np.ndarray) -> np.ndarray:
        is_first = group_start_mask(self.window[passages])
        return is_first | np.roll(is_first, -1)

    def _viable(self, direction: int, is_target: np.ndarray | bool) -> np.ndarray:
        """Return a mask of passages that share enough tokens in ``direction`` to possibly match a target."""
        n_shared = self.n_shared[direction]
        size = self.passage_size
        min_size = np.minimum.reduceat(
            np.where(is_target, size, self.width), self.group_offsets[:-1]
        )
        target_size = np.maximum(
            np.repeat(min_size, np.diff(self.group_offsets)), self.threshold * size
        )
        return (
            n_shared * (1 + self.threshold)
            >= self.threshold * (size + target_size) - EPSILON
        ) & (n_shared > 0)

    def _hopeful(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Drop queries whose sketch rules out every target. Queries with too many targets to scan are kept."""
        keys = np.sort(
            (self.group[targets] * (self.width + 1) + self.size[targets]) << 32
            | targets
        )
        keys, targets, size, base = (
            keys >> 32,
            keys & 0xFFFFFFFF,
            self.size[queries],
            self.group[queries] * (self.width + 1),
        )
        start = np.searchsorted(
            keys, base + np.ceil(self.threshold * size - EPSILON).astype(np.int64)
        )
        max_size = np.minimum(size / self.threshold + EPSILON, self.width).astype(
            np.int64
        )
        counts = np.searchsorted(keys, base + max_size, "right") - start
        is_candidate = np.zeros(len(self.ids), bool)
        is_candidate[queries[counts > SCANNED_PARTNERS]] = True
        counts[counts > SCANNED_PARTNERS] = 0
        for batch in _split_probes(counts, queries):
            pairs = self._plausible(
                np.repeat(queries[batch], counts[batch]),
                targets[concat_ranges(start[batch], counts[batch])],
            )
            is_candidate[self._close_for_their_size(*pairs)[0]] = True
        return queries[is_candidate[queries]]

    def _guesses(
        self, queries: np.ndarray, scan_pos: np.ndarray, first_seen: np.ndarray
    ) -> np.ndarray:
        """Pick a likely target for each query by aligning on the first occurrence of its rarest shared token."""
        is_first = ~self.is_shared[self.direction]
        first_pos = np.zeros(len(first_seen), np.int64)
        first_indices, (positions, starts) = np.flatnonzero(is_first), self._positions(
            queries
        )
        np.maximum.at(first_pos, self.ids.take(first_indices), first_indices)
        frequency = np.where(
            is_first.take(positions),
            len(scan_pos),
            self.frequency.take(self.ids.take(positions)),
        )
        rarest = positions.take(
            sliding_argmin(
                to_rank_keys(frequency.view(np.uint64) << 32), self.width
            ).take(starts)
        )
        anchor = first_pos[self.ids[rarest]]
        return (anchor - rarest + queries).clip(
            self.first[self.window[anchor]], self.last[self.window[anchor]]
        )

    def _positions(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct positions covered by sorted ``passages``, and each passage's offset into them."""
        counts = np.minimum(np.diff(passages, append=len(self.ids)), self.width)
        return concat_ranges(passages, counts), counts_to_offsets(counts)[:-1]

    def _index(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build an inverted index of ``targets`` for the tokens in ``queries``.

        Returns sorted (token, set size) keys, posting list bounds and postings.
        """
        is_query_token = np.zeros(len(self.frequency), bool)
        is_query_token[self.ids.take(self._positions(queries)[0])] = True
        positions = np.flatnonzero(is_query_token[self.ids])
        target_offsets = counts_to_offsets(
            np.bincount(targets, minlength=len(self.ids))
        )
        low = target_offsets.take(self.counted_from.take(positions))
        counts = target_offsets.take(positions + 1) - low
        entries = (self.size.take(targets) << 32 | targets).take(
            concat_ranges(low, counts)
        )
        entries += np.repeat(self.ids[positions] * (self.width + 1) << 32, counts)
        entries.sort()
        key_starts = np.flatnonzero(group_start_mask(entries >> 32))
        return (
            entries[key_starts] >> 32,
            np.append(key_starts, len(entries)),
            entries & 0xFFFFFFFF,
        )

    def _probes(
        self,
        queries: np.ndarray,
        scan_pos: np.ndarray,
        first_seen: np.ndarray,
        keys: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Return ``(query, start, stop)`` posting ranges covering every target that could extend a query's span.

        Such a target contains one of the query's rarest tokens and also one of its tokens outside the span.
        Either lookup is enough to find it, so the one with fewer postings is used.
        """
        size = self.size[queries]
        ids = self.rows[queries].astype(np.int64)
        window = self.window[queries]
        is_seen = first_seen.take(ids) < scan_pos[queries, None]
        by_frequency = np.sort(is_seen * self.frequency.take(ids) << 32 | ids)
        is_new = group_start_mask(by_frequency.ravel())
        is_new[:: self.width] = True
        distinct = by_frequency.compress(is_new)
        min_size = np.ceil(self.threshold * size - EPSILON).astype(np.int64)

        def find_ranges(
            row: np.ndarray, ids: np.ndarray, n_missing: np.ndarray | int
        ) -> tuple[np.ndarray, np.ndarray]:
            # A target missing all rarer tokens has at most this overlap, which bounds its set size.
            overlap = size[row] - n_missing
            base = ids * (self.width + 1)
            max_size = np.minimum(
                overlap / self.threshold + overlap - size[row] + EPSILON, self.width
            ).astype(np.int64)
            start, stop = bounds[
                np.searchsorted(
                    keys, np.column_stack([base + min_size[row], base + max_size + 1])
                )
            ].T
            ranges = np.array([row, start, stop]).compress(start < stop, axis=1)
            return ranges, np.bincount(ranges[0], ranges[2] - ranges[1], len(queries))

        row = offsets_to_group_ids(
            counts_to_offsets(prefix_length := np.minimum(size - min_size + 1, size))
        )
        rarest = distinct[
            counts_to_offsets(size)[row]
            + (n_rarer := concat_ranges(np.zeros_like(size), prefix_length))
        ]
        indices = np.flatnonzero(rarest >> 32 > 0)
        rare, n_rare = find_ranges(
            row[indices], rarest[indices] & 0xFFFFFFFF, n_rarer[indices]
        )
        low = self.low[window] - queries
        high = self.high[window] - queries
        columns = np.arange(self.width)
        indices = np.flatnonzero(
            is_seen
            & ((columns < low[:, None]) | (columns > high[:, None]))
            & (n_rare > 0)[:, None]
        )
        outside, n_outside = find_ranges(indices // self.width, ids.take(indices), 0)
        use_rare = n_rare <= n_outside
        probes = np.hstack(
            [
                rare.compress(use_rare[rare[0]], axis=1),
                outside.compress(~use_rare[outside[0]], axis=1),
            ]
        )
        probes[0] = queries[probes[0]]
        return probes.take(np.argsort(probes[0], kind="stable"), axis=1)

    def _plausible(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep pairs that pass the sketch filter and are at least ``gap`` apart in the search direction."""
        distance = self._differing(queries, targets)
        close = np.flatnonzero(
            distance
            <= int(
                2 * self.width * (1 - self.threshold) / (1 + self.threshold) + EPSILON
            )
        )
        queries = queries.take(close)
        targets = targets.take(close)
        separated = np.flatnonzero(
            self.direction * (self.place.take(queries) - self.place.take(targets))
            >= self.gap
        )
        return queries.take(separated), targets.take(separated)

    def _close_for_their_size(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep pairs within the sketch distance bound for their set sizes, which are small for repetitive text."""
        max_distance = (self.size[queries] + self.size[targets]) * (
            (1 - self.threshold) / (1 + self.threshold)
        ) + EPSILON
        is_close = self._differing(queries, targets) <= max_distance
        return queries[is_close], targets[is_close]

    def _differing(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return sum(
            np.bitwise_count(sketch.take(queries) ^ sketch.take(targets))
            for sketch in self.sketches
        )

    def _verify(self, queries: np.ndarray, targets: np.ndarray) -> None:
        """Verify pairs exactly and record the matches that extend each window's span the most."""
        queries, targets = self._close_for_their_size(queries, targets)
        if not len(queries):
            return
        pairs = np.sort(queries << 32 | targets)
        pairs = pairs.compress(group_start_mask(pairs))
        pairs = pairs.compress(
            _apply_in_batches(self._compare, pairs >> 32, pairs & 0xFFFFFFFF)
        )
        queries, targets = pairs >> 32, pairs & 0xFFFFFFFF
        (low, high), is_first = _apply_in_batches(
            self._trimmed, queries, targets
        ), group_start_mask(self.window[queries])
        window_starts = np.flatnonzero(is_first)
        window = np.cumsum(is_first) - 1
        for rank in (low << 32) - high, low - (high << 32):
            widest = np.flatnonzero(
                rank == np.minimum.reduceat(rank, window_starts)[window]
            )
            widest = widest[group_start_mask(window[widest])]
            widest = widest[self.widens(low[widest], high[widest])]
            self.found.append(
                np.array([low[widest], high[widest], targets[widest], queries[widest]])
            )
            self.cover(low[widest], high[widest])

    def _spans(self) -> np.ndarray:
        """Return the query and target spans of each recorded match."""
        low, high, targets, queries = np.hstack(self.found)
        return np.array(
            [low, high, *_apply_in_batches(self._trimmed, targets, queries)]
        )

    def _compare(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return a mask of pairs whose Jaccard similarity meets the threshold."""
        first = self.rows[queries]
        second = self.rows[targets]
        sizes = self.size[queries] + self.size[targets]
        # Only mismatched positions can add tokens to the union. This upper bound is enough to confirm most matches.
        union = np.minimum(self.size[queries], self.size[targets]) + np.count_nonzero(
            first != second, axis=1
        )
        recheck = np.flatnonzero((sizes - union) / union < self.threshold)
        union[recheck] = 1 + np.count_nonzero(
            np.diff(np.sort(np.hstack([first[recheck], second[recheck]]))), axis=1
        )
        return (sizes - union) / union >= self.threshold

    def _trimmed(self, passages: np.ndarray, matches: np.ndarray) -> np.ndarray:
        """Return the first and last position in each passage whose token also occurs in its matching passage."""
        first = self.rows[passages]
        second = self.rows[matches]
        trim_counts = np.zeros((2, len(passages)), np.int64)
        for count, tokens, boundary_token in zip(
            trim_counts, (first, first[:, ::-1]), (second[:, 0], second[:, -1])
        ):
            pending = np.flatnonzero(tokens[:, 0] != boundary_token)
            for limit in USUAL_TRIM + 1, self.width:
                if len(pending):
                    is_equal = (
                        tokens[pending, :limit, None] == second[pending, None]
                    ).reshape(len(pending), -1)
                    first_hit = is_equal.argmax(axis=1)
                    count[pending], pending = (
                        first_hit // self.width,
                        pending[(first_hit == 0) & ~is_equal[:, 0]],
                    )
        return np.array(
            [passages + trim_counts[0], passages + self.width - 1 - trim_counts[1]]
        )


def _apply_in_batches(
    func: Callable[..., np.ndarray], queries: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Apply ``func`` in batches of ``VERIFY_BATCH_PAIRS`` pairs."""
    batches = (
        slice(start, start + VERIFY_BATCH_PAIRS)
        for start in range(0, len(queries) or 1, VERIFY_BATCH_PAIRS)
    )
    return np.concatenate(
        [func(queries[batch], targets[batch]) for batch in batches], axis=-1
    )


def _build_bit_sketches(tokens: np.ndarray, width: int) -> list[np.ndarray]:
    """Build a bitmap sketch of the ``width`` tokens starting at each position, setting one bit per token.

    The Hamming distance between two sketches is a lower bound on the size of their sets' symmetric difference.
    """
    sketches = []
    for word in range(SKETCH_WORDS):
        bits = ((tokens >> 6) % SKETCH_WORDS == word).astype(np.uint64) << (tokens & 63)
        n_covered = 1
        while n_covered < width:
            step = min(n_covered, width - n_covered)
            bits = bits[:-step] | bits[step:]
            n_covered = n_covered + step
        sketches.append(bits)
    return sketches


def _split_probes(counts: np.ndarray, window: np.ndarray) -> list[slice]:
    """Split probes at window boundaries into batches of about ``FILTER_BATCH_PAIRS`` pairs."""
    if counts.sum() < FILTER_BATCH_PAIRS:
        return [slice(None)]
    window_starts = np.flatnonzero(group_start_mask(window))
    batch_starts = window_starts[
        group_start_mask(counts_to_offsets(counts)[window_starts] // FILTER_BATCH_PAIRS)
    ]
    return [slice(start, end) for start, end in pairwise([*batch_starts, len(counts)])]
