"""Remove spans that already occur in an earlier document, running an exact matcher on one small shard at a time.

A text is a sequence of units (bytes or words), and a window is a fixed number of consecutive units. A :class:`Matcher`
selects anchors such that identical windows always have the same anchors. The pipeline has five steps:

1. Count anchors across all documents. Windows without a repeated anchor are provably unique and are filtered out.
2. Shuffle each remaining window once. Its route (the shuffle key) is derived from the canonical location of one of its
   anchors. Adjacent windows in a duplicated passage share that location, so they are shuffled as a single passage.
   Frequent anchors are salted across multiple routes.
3. Run the matcher on the actual text of each shard of routes to find the first occurrence of each window.
4. For salted routes, compare the first occurrences of all salts to find the global first occurrence.
5. Shuffle the matches back to their documents, merge contiguous matches, and remove the matched spans.

Hashes are only used to select candidates, so a collision costs time but never changes the result.
"""

from collections.abc import Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct, when
from pyspark.sql.types import StructType

from coppice.llm.arrays import (
    Texts,
    flatten,
    to_list_array,
    merge_ranges,
    mix64,
    lengths_to_offsets,
    parent_indices,
    row_indices_at,
    run_bounds,
    split_ranges,
    window_starts,
)
from coppice.llm.blocks import Blocks, DuplicateKeyStats
from coppice.llm.exchange import NO_LOCATION
from coppice.llm.tasks import rebatch_by_key

# Anchors are salted so that each route receives at most roughly this many occurrences of an anchor.
OCCURRENCES_PER_ROUTE = 512

_SHARD_BYTES = 2**18
_PASSAGE_WINDOWS = 2048
_SALTED_SPAN_LENGTH = 4096
_MAX_ID = np.iinfo(np.int64).max

_PASSAGES_SCHEMA = "route long, salted boolean, doc_id long, block long, position long, start long, text binary"
_MATCHES_SCHEMA = (
    "block long, doc_id long, source_id long, source_start long, n_windows long, positions array<long>, "
    "contested binary"
)
_RESULT_SCHEMA = (
    "n_units long, n_removed long, n_spans long, kept binary, "
    "repeats array<struct<start: long, length: long, source_id: long, source_start: long>>"
)


class Units(NamedTuple):
    """Texts split into units. ``bounds`` holds the byte offset of each unit, or is None if the units are bytes."""

    texts: Texts
    offsets: np.ndarray
    bounds: np.ndarray | None = None

    def byte_at(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.bounds is None else self.bounds[positions]

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.BinaryArray:
        data = self.texts.data.tobytes()
        ranges = zip(self.byte_at(starts).tolist(), self.byte_at(stops).tolist())
        return pa.array([data[start:stop] for start, stop in ranges], pa.binary())


class Anchors(NamedTuple):
    """Anchor occurrences. Each covers the windows that begin in ``[start, stop)``."""

    hashes: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


class Matcher(Protocol):
    window: int

    def units(self, texts: Texts) -> Units:
        """Split texts into units, normalised so that equal windows have identical bytes."""

    def anchors(self, units: Units) -> Anchors:
        """Return anchors in order. Equal windows must share hashes, and each window needs an anchor with a location."""

    def first_occurrences(self, units: Units) -> np.ndarray:
        """Return the position of the first occurrence of each window, in window order."""


def remove_repeats(
    docs: DataFrame,
    matcher: Matcher,
    block_bytes: int,
    route_occurrences: int,
    whole_characters: bool = False,
) -> DataFrame:
    """Return one row per input row with the remaining units (``kept``), removal details and the ``others`` struct."""
    if matcher.window < 2:
        raise ValueError(f"a window needs at least two units, not {matcher.window}")

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "route", _SHARD_BYTES):
            yield from _find_matches(matcher, shard).to_batches()

    def remove_spans(_: int, documents: pa.Table, matches: pa.Table) -> pa.Table:
        return _remove_matched_spans(matcher, documents, matches, whole_characters)

    blocks = Blocks(docs, block_bytes)
    passages = (
        route_passages(blocks, matcher, route_occurrences)
        .repartition("route")
        .sortWithinPartitions("route")
    )
    matches = _resolve_salted_matches(
        passages.mapInArrow(match_partition, _MATCHES_SCHEMA)
    )
    return blocks.combine(
        matches,
        remove_spans,
        StructType.fromDDL(_RESULT_SCHEMA).add("others", blocks.others_type),
    )


def route_passages(
    blocks: Blocks, matcher: Matcher, route_occurrences: int = OCCURRENCES_PER_ROUTE
) -> DataFrame:
    """Return the ``text`` of all candidate windows, merged into passages that share a ``route`` (steps 1 and 2)."""

    def extract_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        anchors = matcher.anchors(matcher.units(texts))
        return anchors.hashes, anchors.places

    def route_block(
        block_id: int, documents: pa.Table, key_stats: DuplicateKeyStats
    ) -> pa.Table:
        return _extract_passages(
            matcher, block_id, documents, key_stats, route_occurrences
        )

    return blocks.tally(extract_keys, route_block, _PASSAGES_SCHEMA)


def _extract_passages(
    matcher: Matcher,
    block_id: int,
    documents: pa.Table,
    key_stats: DuplicateKeyStats,
    route_occurrences: int,
) -> pa.Table:
    """Extract the passages of a block whose windows have a repeated anchor, and assign each a route."""
    units = matcher.units(Texts.of(documents["text"]))
    anchors = matcher.anchors(units)
    found, counts, canonical_locs = key_stats.look_up(anchors.hashes)
    # Round up to a power of two so that adjacent anchors of similar frequency stay on the same route.
    n_salts = (2 ** np.ceil(np.log2(np.maximum(counts / route_occurrences, 1)))).astype(
        np.uint64
    )
    selected, starts, stops = _select_window_anchors(
        Anchors(*(values[found] for values in anchors)), n_salts, canonical_locs
    )
    n_salts = n_salts[selected]
    canonical_locs = canonical_locs[selected]
    rows = row_indices_at(units.offsets, starts)

    span_starts = starts - (starts - units.offsets[rows]) % _SALTED_SPAN_LENGTH
    routes = (
        mix64(canonical_locs) + n_salts + mix64(block_id << 32 | span_starts) % n_salts
    ).view(np.int64)

    first_idx, stops = merge_ranges(starts, stops, routes)
    range_idx, starts, stops = split_ranges(starts[first_idx], stops, _PASSAGE_WINDOWS)
    first_idx = first_idx[range_idx]
    return pa.table(
        {
            "route": routes[first_idx],
            "salted": n_salts[first_idx] > 1,
            "doc_id": documents["doc_id"]
            .fill_null(_MAX_ID)
            .to_numpy()[rows[first_idx]],
            "block": np.full(len(first_idx), block_id),
            "position": starts,
            "start": starts - units.offsets[rows[first_idx]],
            "text": units.excerpts(starts, stops + matcher.window - 1),
        }
    )


def _select_window_anchors(
    repeated: Anchors, n_salts: np.ndarray, canonical_locs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Select one repeated anchor per window, and return runs of windows as (anchor index, start, stop) arrays.

    Anchors are ranked by salt count, then by canonical location. Both depend only on the text, so equal windows select
    the same anchor. A window is unique, and is dropped, if none of its repeated anchors has a location.
    """
    _, locations, starts, stops = repeated
    if not (starts[1:] < stops[:-1]).any():
        return np.arange(len(starts)), starts, stops
    order = np.lexsort((canonical_locs, n_salts))
    starts, widths, has_location = (
        starts[order],
        (stops - starts)[order],
        locations[order] != NO_LOCATION,
    )
    best_ranks = np.full(stops.max(), len(order))
    is_candidate = np.zeros(stops.max(), bool)
    for step in range(widths.max()):
        ranks = np.flatnonzero(widths > step)
        np.minimum.at(best_ranks, starts[ranks] + step, ranks)
        is_candidate[starts[ranks[has_location[ranks]]] + step] = True
    windows = np.flatnonzero(is_candidate)
    bounds = run_bounds(best_ranks[windows], windows - np.arange(len(windows)))
    run_starts = windows[bounds[:-1]]
    return order[best_ranks[run_starts]], run_starts, run_starts + np.diff(bounds)


def _find_matches(matcher: Matcher, shard: pa.Table) -> pa.Table:
    """Find runs of duplicate windows, each with its source and the positions where it recurs within one block.

    Windows on a salted route that match no earlier document in this shard are also returned, with their text in
    ``contested``, so that they can be resolved across salts.
    """
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    salted, doc_ids, block_ids, block_positions, doc_positions = (
        shard[name].to_numpy()
        for name in ("salted", "doc_id", "block", "position", "start")
    )
    units = matcher.units(Texts.of(shard["text"]))
    passage_idx = parent_indices(units.offsets)
    windows = window_starts(units.offsets, matcher.window)
    sources = matcher.first_occurrences(units)
    repeated = doc_ids[passage_idx[sources]] < doc_ids[passage_idx[windows]]
    unresolved = np.flatnonzero(~repeated & salted[passage_idx[windows]])

    repeated = np.flatnonzero(repeated)
    steps = np.arange(len(repeated))
    runs = run_bounds(windows[repeated] - steps, sources[repeated] - steps)
    first_idx = np.concatenate([repeated[runs[:-1]], unresolved])
    # A length of zero is a sentinel for an unresolved window until the output table is built.
    lengths = np.concatenate([np.diff(runs), np.zeros_like(unresolved)])

    order = np.lexsort(
        (lengths, sources[first_idx], block_ids[passage_idx[windows[first_idx]]])
    )
    windows = windows[first_idx[order]]
    sources = sources[first_idx[order]]
    lengths = lengths[order]
    match_rows = passage_idx[windows]
    bounds = run_bounds(block_ids[match_rows], sources, lengths)
    positions = to_list_array(
        block_positions[match_rows] + windows - units.offsets[match_rows], bounds
    )
    match_rows = match_rows[bounds[:-1]]
    sources = sources[bounds[:-1]]
    lengths = lengths[bounds[:-1]]
    source_rows = passage_idx[sources]
    return pa.table(
        {
            "block": block_ids[match_rows],
            "doc_id": doc_ids[match_rows],
            "source_id": doc_ids[source_rows],
            "source_start": doc_positions[source_rows]
            + sources
            - units.offsets[source_rows],
            "n_windows": np.maximum(lengths, 1),
            "positions": positions,
            "contested": units.excerpts(
                sources, sources + matcher.window * (lengths == 0)
            ),
        }
    )


def _resolve_salted_matches(matches: DataFrame) -> DataFrame:
    """Assign each ``contested`` window its earliest source across all salts, since each salt only reports its own."""
    source = struct("source_id", "source_start")
    resolved_key = when(length("contested") == 0, struct("block", source))
    first_source = F.min(source).over(Window.partitionBy("contested", resolved_key))
    return (
        matches.withColumn("first", first_source)
        .filter(col("first.source_id") < col("doc_id"))
        .select("block", "first.*", "n_windows", "positions")
    )


def _remove_matched_spans(
    matcher: Matcher, documents: pa.Table, matches: pa.Table, whole_characters: bool
) -> pa.Table:
    units = matcher.units(Texts.of(documents["text"]))
    starts, stops, source_ids, source_starts = _maximal_repeats(matches, matcher.window)
    rows = row_indices_at(units.offsets, starts)
    repeats = pa.StructArray.from_arrays(
        [starts - units.offsets[rows], stops - starts, source_ids, source_starts],
        ["start", "length", "source_id", "source_start"],
    )

    if whole_characters:
        starts = _align_to_char_boundary(units.texts, starts, -1)
        stops = _align_to_char_boundary(units.texts, stops, 1)
    first_idx, span_stops = merge_ranges(starts, stops, rows)
    span_starts = starts[first_idx]
    span_offsets = np.searchsorted(span_starts, units.offsets)
    byte_bounds = units.byte_at(np.column_stack([span_starts, span_stops]).ravel())
    run_lengths = np.diff(byte_bounds, prepend=0, append=len(units.texts.data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    deduped = Texts(
        units.texts.data[keep_mask],
        units.texts.offsets - lengths_to_offsets(run_lengths[1::2])[span_offsets],
    )
    return pa.table(
        {
            "n_units": np.diff(units.offsets),
            "n_removed": np.diff(
                lengths_to_offsets(span_stops - span_starts)[span_offsets]
            ),
            "n_spans": np.diff(span_offsets),
            "kept": deduped.to_arrow(),
            "repeats": to_list_array(repeats, np.searchsorted(starts, units.offsets)),
            "others": documents["others"],
        }
    )


def _align_to_char_boundary(
    texts: Texts, positions: np.ndarray, direction: int
) -> np.ndarray:
    """Move byte positions in ``direction`` to a UTF-8 character boundary, skipping up to three continuation bytes."""
    is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
    is_continuation[texts.offsets] = False
    for _ in range(3):
        positions = positions + direction * is_continuation[positions]
    return positions


def _maximal_repeats(matches: pa.Table, window: int) -> tuple[np.ndarray, ...]:
    """Merge matches that are contiguous in both documents, and return starts, stops and sources sorted by start."""
    starts, offsets = flatten(matches["positions"])
    source_ids, source_starts, n_windows = (
        matches[name].to_numpy()[parent_indices(offsets)]
        for name in ("source_id", "source_start", "n_windows")
    )
    first_idx, stops = merge_ranges(
        starts, starts + n_windows, source_starts - starts, source_ids
    )
    order = np.lexsort((-stops, starts[first_idx]))
    first_idx = first_idx[order]
    stops = stops[order] + window - 1

    extends_coverage = np.diff(np.maximum.accumulate(stops), prepend=0) > 0
    first_idx = first_idx[extends_coverage]
    stops = stops[extends_coverage]
    # Periodic text matches at every shift. Of the repeats that start within one window, keep only the first and last,
    # which cover the rest.
    bounds = run_bounds(starts[first_idx] // window)
    outer = np.union1d(bounds[:-1], bounds[1:] - 1)
    return (
        starts[first_idx[outer]],
        stops[outer],
        source_ids[first_idx[outer]],
        source_starts[first_idx[outer]],
    )
