"""Exact substring deduplication using suffix arrays and the Burrows-Wheeler transform (BWT).

Suffixes are sharded by the minimizer of their first ``min_length`` bytes, so suffixes that share a prefix of that
length are colocated (see :mod:`coppice.llm.repeats`). Each shard sorts its suffixes and computes their longest common
prefix (LCP) lengths from the BWT, shortest first, using the interval expansion of Beller, Gog, Ohlebusch and
Schnattinger (2013). Expansion stops at ``min_length``: adjacent suffixes not yet separated share a prefix that long.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from coppice.llm.arrays import (
    GOLDEN,
    Texts,
    expand_ranges,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    split_ranges,
    window_starts,
)
from coppice.llm.blocks import BLOCK_BYTES
from coppice.llm.exchange import NO_LOCATION
from coppice.llm.frames import unwrap_struct
from coppice.llm.repeats import OCCURRENCES_PER_ROUTE, Anchors, Units, remove_repeats

_HASH_BATCH_SIZE = 2**15
_LOCATION_GRANULARITY_BYTES = 512


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    route_occurrences: int = OCCURRENCES_PER_ROUTE,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_length``-byte substring that occurs in a document with a smaller id.

    Returns one row per input row, with ``text`` replaced by:

    - ``kept``: the remaining bytes. A removed span can split a character; with ``whole_characters`` the entire
      character is removed, so ``kept`` can be cast to a string.
    - ``n_bytes``, ``n_removed``, and ``n_spans``, the number of maximal removed spans.
    - ``repeats``: the ``start`` and ``length`` of exact repeats that together cover the matched bytes, each with the
      ``source_id`` and ``source_start`` of an earlier occurrence.

    Substrings are matched against the original input and never span documents. Null text is treated as empty. Rows with
    the same id are not deduplicated against each other, and null ids sort last. Long texts are never truncated.
    """
    deduped = remove_repeats(
        docs,
        SuffixMatcher(min_length),
        block_bytes,
        route_occurrences,
        whole_characters,
    )
    counts = {
        "n_bytes": deduped.n_units,
        "n_removed": deduped.n_removed,
        "n_spans": deduped.n_spans,
    }
    return unwrap_struct(
        deduped, "others", kept=deduped.kept, **counts, repeats=deduped.repeats
    )


@dataclass(frozen=True)
class SuffixMatcher:
    window: int

    def units(self, texts: Texts) -> Units:
        return Units(texts, texts.offsets)

    def anchors(self, units: Units) -> Anchors:
        """Return one anchor for each run of windows with the same minimizer."""
        data, offsets = units.texts
        eligible_rows = np.flatnonzero(np.diff(offsets) >= self.window)
        valid_starts = offsets[eligible_rows]
        valid_stops = offsets[eligible_rows + 1] - self.window + 1
        is_boundary = np.zeros(len(data), bool)
        is_boundary[valid_starts] = is_boundary[valid_stops] = True

        hashes, prev_hash = [np.zeros(0, np.uint64)], 0
        for start in range(0, len(data), _HASH_BATCH_SIZE):
            batch_mask = is_boundary[start : start + _HASH_BATCH_SIZE]
            min_hashes = minimizers(
                data[start : start + len(batch_mask) + self.window], self.window
            )[: len(batch_mask)]
            batch_mask[0] |= min_hashes[0] != prev_hash
            batch_mask[1:] |= min_hashes[1:] != min_hashes[:-1]
            hashes.append(min_hashes[batch_mask])
            prev_hash = min_hashes[-1]

        bounds = np.append(np.flatnonzero(is_boundary), len(data))
        valid_runs = expand_ranges(
            np.searchsorted(bounds, valid_starts), np.searchsorted(bounds, valid_stops)
        )
        # Only periodic text has runs longer than a window. Split them so that salting reflects their true size.
        run_idx, starts, stops = split_ranges(
            bounds[valid_runs], bounds[valid_runs + 1], self.window
        )
        # Minimizers are skewed toward low hash values and would all fall in the first buckets without rehashing.
        return Anchors(
            mix64(np.concatenate(hashes)[valid_runs[run_idx]]),
            starts // _LOCATION_GRANULARITY_BYTES % NO_LOCATION,
            starts,
            stops,
        )

    def first_occurrences(self, units: Units) -> np.ndarray:
        """Find the first occurrence of each window. Identical passages are indexed once and share suffix intervals."""
        passages = units.texts.to_arrow().dictionary_encode()
        data, offsets = Texts.of(passages.dictionary)
        suffixes = build_suffix_array(data, self.window)
        lcp = build_lcp_array(data[suffixes - 1], self.window)
        interval_ids = np.empty(len(data), np.int64)
        interval_ids[suffixes] = np.cumsum(lcp < self.window) - 1

        dict_idx = passages.indices.to_numpy()
        intervals = interval_ids[
            expand_ranges(offsets[dict_idx], offsets[dict_idx + 1] - self.window + 1)
        ]
        first_positions = np.full(len(data), units.offsets[-1])
        np.minimum.at(
            first_positions, intervals, window_starts(units.offsets, self.window)
        )
        return first_positions[intervals]


def minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum n-gram hash of the window at each position, where n is about two thirds of the window size.

    Equal windows have equal minimizers, and adjacent windows usually share one. The input is zero-padded at the end.
    """
    ngram_size = max(2 * window // 3, 1)
    ngram_size -= ngram_size % 8 if ngram_size > 8 else 0
    partial_hashes = mix64(
        sliding_uint64(np.pad(data, (0, window)))
        & np.uint64(2 ** (8 * min(ngram_size, 8)) - 1)
    )
    n_ngrams = len(data) + window - ngram_size
    hashes = partial_hashes[:n_ngrams].copy()
    for step in range(8, ngram_size, 8):
        hashes *= GOLDEN
        hashes += partial_hashes[step : step + n_ngrams]
    covered = 1
    while step := min(covered, window - ngram_size + 1 - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a cyclic suffix array by prefix doubling, sorted by at least the first ``depth`` bytes.

    Backward extension only counts symbols before and within a string's interval, so deeper sorting is unnecessary.
    """
    ranks = np.zeros(len(data), np.int64)
    sorted_depth = 2
    for step in range(sorted_depth):
        ranks = ranks << 8 | np.roll(data, -step)
    while True:
        suffixes, keys = _sort_with_indices(
            ranks * (ranks.max() + 1) + np.roll(ranks, -sorted_depth)
        )
        sorted_depth *= 2
        if sorted_depth >= depth:
            return suffixes
        ranks[suffixes] = lengths_to_offsets(keys[1:] != keys[:-1])


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted keys, avoiding argsort when a key and its index fit in one int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed & (2**index_bits - 1), packed >> index_bits


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the LCP length of each sorted suffix and its predecessor, capped at ``limit``, using only the BWT.

    Each iteration takes the suffix intervals for strings of one length and extends them backward by every preceding
    symbol. When a new interval ends at an unvisited boundary, the LCP at that boundary equals the length before the
    extension. Only those intervals carry over to the next iteration, so each boundary is expanded once.
    """
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable").astype(np.int32)
    last_to_first = np.empty(size, np.int32)
    last_to_first[by_symbol] = np.arange(size, dtype=np.int32)
    is_same_symbol = np.diff(bwt[by_symbol]) == 0
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[by_symbol[1:]] = np.where(is_same_symbol, by_symbol[:-1], -1)
    next_occurrence[by_symbol[:-1]] = np.where(is_same_symbol, by_symbol[1:], size)

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    stops = np.array([size], np.int32)
    for length in range(limit):
        rows = expand_ranges(starts, stops)
        widths = stops - starts
        # A symbol's first and last rows in an interval map to the endpoints of the extended interval. Intervals for
        # strings of the same length are disjoint, so sorting pairs up the endpoints.
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(stops, widths)]
        starts = np.sort(last_to_first[first_rows])
        stops = np.sort(last_to_first[last_rows]) + 1
        unvisited = lcp[stops] == limit
        starts = starts[unvisited]
        stops = stops[unvisited]
        lcp[stops] = length
    return lcp[:-1]
