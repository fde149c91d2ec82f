"""T-occurrence search on inverted lists: DivideSkip and MergeSkip, based on Li, Lu and Lu (2008)."""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from coppice.llm.arrays import run_bounds

# The paper's cost of a binary search relative to a heap operation. Determines how many lists are treated as long.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each set member to a sorted posting list of the ids of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        members = np.concatenate(sets)
        order = np.argsort(members, kind="stable")
        set_ids = np.repeat(
            np.arange(len(sets)), [len(member_set) for member_set in sets]
        )[order]
        bounds = run_bounds(members[order])
        self._size = len(sets)
        self._members = members[order[bounds[:-1]]]
        self._postings = set_ids.tolist()
        # Encode (list, set id) as a sorted composite key, so that a single binary search call probes many lists.
        self._keys = (
            np.repeat(np.arange(len(bounds) - 1) * self._size, np.diff(bounds))
            + set_ids
        )

    def search(
        self,
        query: np.ndarray,
        min_overlap: int,
        id_range: range,
        next_candidate: Callable[[int], int] = int,
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for sets in ``id_range`` with at least ``min_overlap`` members of ``query``.

        A match must appear in some short posting lists even if it is in all the long ones, so only the short lists are
        merged, and the long lists are probed for the resulting candidates. ``next_candidate`` returns the first id at
        or after a given id that the caller still needs; other ids are skipped.
        """
        slots = np.searchsorted(self._members, query)
        base_keys = slots[self._members.take(slots, mode="clip") == query] * self._size
        starts, stops = (
            np.searchsorted(self._keys, base_keys + bound)
            for bound in (id_range.start, id_range.stop)
        )
        lengths = stops - starts
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        if len(longest_first) < min_overlap:
            return
        n_long = min(
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)),
            min_overlap - 1,
        )
        long_base_keys = np.sort(base_keys[longest_first[:n_long]])
        short_indices = longest_first[n_long:]

        short_lists = zip(starts[short_indices].tolist(), stops[short_indices].tolist())
        for set_id, count in merge_skip(
            self._postings, short_lists, min_overlap - n_long, next_candidate
        ):
            probes = long_base_keys + set_id
            count += int(
                np.count_nonzero(
                    self._keys.take(np.searchsorted(self._keys, probes), mode="clip")
                    == probes
                )
            )
            if count >= min_overlap:
                yield set_id, count


def merge_skip(
    postings: Sequence[int],
    lists: Iterable[tuple[int, int]],
    min_count: int,
    next_candidate: Callable[[int], int] = int,
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, count)`` for ids in at least ``min_count`` lists. Each list is a non-empty range of ``postings``."""
    heap = [(postings[start], start, stop) for start, stop in lists]
    heapify(heap)
    while len(heap) >= min_count:
        top_id, popped = heap[0][0], []
        candidate_id = next_candidate(top_id)
        target_id = max(candidate_id, top_id + 1)
        while heap and heap[0][0] < target_id:
            popped.append(heappop(heap))
        if candidate_id == top_id and len(popped) >= min_count:
            yield top_id, len(popped)
        elif len(popped) < min_count:
            # No id below the head of the min_count-th list can meet the threshold, so advance earlier lists to it.
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target_id = heap[0][0]
        for _, start, stop in popped:
            start = bisect_left(postings, target_id, start, stop)
            if start < stop:
                heappush(heap, (postings[start], start, stop))
