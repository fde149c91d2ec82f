"""Deduplicate word sequences using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, and only those blocks are indexed. Every window
contains a complete block, so probing the index at every word position finds all of its duplicates. Block matches are
then extended word by word and merged into maximal exact repeats (see :mod:`coppice.llm.repeats`).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import rtrim

from coppice.llm.arrays import (
    NOT_SPACE,
    Texts,
    hash_ranges,
    hash_windows,
    lengths_to_offsets,
    parent_indices,
    split_words,
    window_starts,
)
from coppice.llm.blocks import BLOCK_BYTES
from coppice.llm.exchange import NO_LOCATION
from coppice.llm.frames import unwrap_struct
from coppice.llm.repeats import OCCURRENCES_PER_ROUTE, Anchors, Units, remove_repeats

_LOCATION_GRANULARITY_WORDS = 128


def remove_repeated_words(
    docs: DataFrame,
    window: int = 13,
    block_bytes: int = BLOCK_BYTES,
    route_occurrences: int = OCCURRENCES_PER_ROUTE,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Returns one row per input row, with:

    - ``text``: the remaining words, joined by single spaces.
    - ``n_words`` and ``n_removed``.
    - ``repeats``: the ``start`` and ``length``, in words, of exact repeats that together cover the removed text, each
      with the ``source_id`` and ``source_start`` of an earlier occurrence.

    Windows are matched against the original input and never span documents. Null text has no words. Rows with the same
    id are not deduplicated against each other, and null ids sort last. Long texts are searched without truncation.
    """
    deduped = remove_repeats(docs, BlockMatcher(window), block_bytes, route_occurrences)
    text = rtrim(deduped.kept.cast("string"))
    return unwrap_struct(
        deduped,
        "others",
        text=text,
        n_words=deduped.n_units,
        n_removed=deduped.n_removed,
        repeats=deduped.repeats,
    )


@dataclass(frozen=True)
class BlockMatcher:
    window: int

    @property
    def block(self) -> int:
        """The largest block size, in words, for which every window contains a complete block."""
        return (self.window + 1) // 2

    def units(self, texts: Texts) -> Units:
        """Tokenize the texts into words, each followed by a single space."""
        words = split_words(texts)
        bounds = lengths_to_offsets(words.stops - words.starts + 1)
        is_word_byte = np.ones(bounds[-1], bool)
        is_word_byte[bounds[1:] - 1] = False
        normalized = np.full(bounds[-1], ord(" "), np.uint8)
        normalized[is_word_byte] = texts.data[NOT_SPACE[texts.data]]
        return Units(Texts(normalized, bounds[words.offsets]), words.offsets, bounds)

    def anchors(self, units: Units) -> Anchors:
        """Build a probe at every word position. Only block-aligned probes get a location and are indexed."""
        probes, doc_starts, start_limits = self._probes(units)
        hashes = hash_windows(
            hash_ranges(units.texts.data, units.bounds[:-1], units.bounds[1:] - 1),
            self.block,
        )
        locations = np.where(
            (probes - doc_starts) % self.block == 0,
            probes // _LOCATION_GRANULARITY_WORDS % NO_LOCATION,
            NO_LOCATION,
        )
        starts = np.maximum(probes + self.block - self.window, doc_starts)
        return Anchors(
            hashes[probes], locations, starts, np.minimum(probes + 1, start_limits)
        )

    def first_occurrences(self, units: Units) -> np.ndarray:
        """Return the position of the first occurrence of each window.

        All hits on a block are extended together, refining their equivalence classes one word at a time. This takes a
        fixed number of steps per hit, whereas pairwise extension would be quadratic in the number of hits.
        """
        word_ids = (
            Texts(units.texts.data, units.bounds)
            .to_arrow()
            .dictionary_encode()
            .indices.to_numpy()
        )
        probes, doc_starts, start_limits = self._probes(units)
        probe_classes = np.zeros(len(probes), np.int64)
        for step in range(self.block):
            probe_classes = _refine_classes(probe_classes, word_ids[probes + step])
        is_aligned = (probes - doc_starts) % self.block == 0
        is_hit = np.isin(probe_classes, probe_classes[is_aligned])
        hits = probes[is_hit]
        doc_starts = doc_starts[is_hit]
        start_limits = start_limits[is_hit]

        max_extension = self.window - self.block
        left_classes = [probe_classes[is_hit]]
        right_classes = [probe_classes[is_hit]]
        for step in range(max_extension):
            left_classes.append(
                _refine_classes(
                    left_classes[-1], word_ids.take(hits - step - 1, mode="clip")
                )
            )
            right_classes.append(
                _refine_classes(
                    right_classes[-1],
                    word_ids.take(hits + self.block + step, mode="clip"),
                )
            )

        sources = np.arange(len(word_ids))
        for n_left in range(max_extension + 1):
            valid = np.flatnonzero(
                (hits - n_left >= doc_starts) & (hits - n_left < start_limits)
            )
            starts = hits[valid] - n_left
            window_classes = _refine_classes(
                left_classes[n_left][valid],
                right_classes[max_extension - n_left][valid],
            )
            earliest_starts = np.full(len(valid), len(word_ids))
            np.minimum.at(earliest_starts, window_classes, starts)
            sources[starts] = np.minimum(
                sources[starts], earliest_starts[window_classes]
            )
        return sources[window_starts(units.offsets, self.window)]

    def _probes(self, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start of each block-sized probe and the half-open range of window starts in its document."""
        probes = window_starts(units.offsets, self.block)
        rows = parent_indices(units.offsets)[probes]
        doc_starts = units.offsets[rows]
        start_limits = units.offsets[rows + 1] - self.window + 1
        has_window = doc_starts < start_limits
        return probes[has_window], doc_starts[has_window], start_limits[has_window]


def _refine_classes(classes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Split equivalence classes by an additional value and renumber them from zero."""
    return pd.factorize(classes << 32 | values)[0]
