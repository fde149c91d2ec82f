"""Packed shuffle format for sending keys from blocks to the buckets that count them, and returning the totals.

If every block wrote to every bucket, the row count would grow quadratically with the corpus until each row held a
single key, and a key present in all blocks would send a row from each of them to one task. Both fan-out and fan-in are
therefore capped at ``fan_out``. When one hop cannot reach all buckets, keys pass through relays, as in a butterfly
network. A relay aggregates one slice of the keys for one group of blocks, so it holds no more data than a block.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from coppice.llm.arrays import Texts, expand_ranges, lengths_to_offsets, run_bounds

# With 3 MB blocks, one hop handles 50 GB and two handle 800 TB, while each row still holds a few dozen keys.
FAN_OUT = 2**14

# Sentinel location for an occurrence that is counted but cannot be its key's owner.
NO_LOCATION = 2**16 - 1

PACKED_SCHEMA = "sender long, receiver long, entries binary"

_NO_OWNER = np.iinfo(np.int64).max
_MAX_COUNT = 2**32 - 1


class Counts(NamedTuple):
    """Keys with their occurrence counts and owners (``homes``). A key's owner is its smallest (block, location)."""

    keys: np.ndarray
    counts: np.ndarray
    homes: np.ndarray

    @classmethod
    def of_block(
        cls, block_id: int, keys: np.ndarray, locations: np.ndarray
    ) -> "Counts":
        """Compute one block's totals from the key and location of each occurrence."""
        order = np.argsort(keys)
        bounds = run_bounds(keys[order])
        locations = np.minimum.reduceat(locations[order], bounds[:-1])
        return cls(
            keys[order[bounds[:-1]]],
            np.diff(bounds),
            _encode_owners(np.int64(block_id), locations),
        )

    def added_up(self) -> "Counts":
        """Aggregate to one entry per distinct key, in ascending key order."""
        keys, counts, owners = self.take(np.argsort(self.keys))
        run_starts = run_bounds(keys)[:-1]
        totals = np.add.reduceat(counts, run_starts, dtype=np.int64).clip(
            max=_MAX_COUNT
        )
        return Counts(keys[run_starts], totals, np.minimum.reduceat(owners, run_starts))

    def repeated(self) -> "Counts":
        return self.take(np.flatnonzero((self.counts > 1) & (self.homes != _NO_OWNER)))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, "Counts"]:
        """Look up ``keys`` and return the indices of those found, along with their entries."""
        entry_indices = pd.Index(self.keys).get_indexer(keys)
        matched_indices = np.flatnonzero(entry_indices >= 0)
        return matched_indices, self.take(entry_indices[matched_indices])

    def take(self, indices: np.ndarray) -> "Counts":
        return Counts(*(values[indices] for values in self))


class Hop(NamedTuple):
    """One shuffle stage that routes keys toward their buckets.

    The upper 32 bits of a key are its bucket, read in base ``fan_out``. Each hop uses the leading digit to choose a
    receiver and sends only the remainder. Keys are partitioned into ``n_slices`` across the senders, and each receiver
    covers ``n_buckets``. Senders and receivers are numbered by block group first, then by slice.
    """

    fan_out: int
    n_slices: int
    n_buckets: int

    def ask(self, sender: int, totals: Counts) -> pa.Table:
        """Encode a sender's totals as request rows. The keys must be in ascending order."""
        digits, keys = np.divmod(totals.keys, self.n_buckets << 32)
        entry_flags = (totals.homes == _NO_OWNER) << 1 | (totals.counts == 1)
        order = np.argsort(digits << 2 | entry_flags, kind="stable")
        block_group, sender_slice = divmod(sender, self.n_slices)
        receivers = (
            block_group // self.fan_out * self.n_slices + sender_slice
        ) * self.fan_out + digits
        entries = totals._replace(keys=keys).take(order)
        return _pack(
            np.full(len(keys), sender),
            receivers,
            entries,
            self._layout(from_block=self.n_slices == 1),
        )

    def asked(self, requests: pa.Table) -> tuple[np.ndarray, Counts]:
        """Decode one receiver's request rows into the sender of each entry and the entries themselves."""
        senders, keys, counts, owners = _unpack(
            requests, "sender", self._layout(from_block=self.n_slices == 1)
        )
        return senders, Counts(
            keys,
            counts,
            _encode_owners(senders, owners) if self.n_slices == 1 else owners,
        )

    def answer(
        self, receiver: int, senders: np.ndarray, keys: np.ndarray, totals: Counts
    ) -> pa.Table:
        """Look up ``keys`` in ``totals`` and encode the matches as response rows for their senders."""
        matched_indices, entries = totals.find(keys)
        return _pack(
            senders[matched_indices],
            np.full(len(matched_indices), receiver),
            entries,
            self._layout(),
        )

    def answered(self, responses: pa.Table) -> Counts:
        """Decode one sender's response rows into totals, restoring the leading digit of each key."""
        receivers, keys, counts, owners = _unpack(responses, "receiver", self._layout())
        return Counts(
            receivers % self.fan_out * (self.n_buckets << 32) + keys, counts, owners
        )

    def _layout(self, from_block: bool = False) -> np.dtype:
        """Return the entry dtype. A block sends only the owner's location, since the row identifies the block."""
        key_dtype = "<u4" if self.n_buckets == 1 else "<i8"
        return np.dtype(
            [
                ("key", key_dtype),
                ("count", "<u4"),
                ("home", "<u2" if from_block else "<i8"),
            ]
        )


def plan_hops(n_blocks: int, max_fan_out: int = FAN_OUT) -> list[Hop]:
    """Plan the fewest hops, with the smallest fan-out, that route ``n_blocks`` blocks to at least as many buckets."""
    if max_fan_out < 2:
        raise ValueError(f"a sender needs at least two receivers, not {max_fan_out}")
    n_hops = 1
    while max_fan_out**n_hops < n_blocks:
        n_hops += 1
    fan_out = next(
        width for width in range(1, max_fan_out + 1) if width**n_hops >= n_blocks
    )
    return [
        Hop(fan_out, fan_out**hop_index, fan_out ** (n_hops - hop_index - 1))
        for hop_index in range(n_hops)
    ]


def _encode_owners(block_ids: np.ndarray, locations: np.ndarray) -> np.ndarray:
    return np.where(locations == NO_LOCATION, _NO_OWNER, block_ids << 16 | locations)


def _pack(
    senders: np.ndarray,
    receivers: np.ndarray,
    fields: Sequence[np.ndarray],
    layout: np.dtype,
) -> pa.Table:
    """Pack each run of entries with the same sender and receiver into one row.

    Keys are delta-encoded, and each row is stored as byte planes: the first byte of every entry, then the second, and
    so on. Most planes are then nearly constant, so shuffle compression all but eliminates them.
    """
    bounds = run_bounds(senders, receivers)
    entries = np.empty(len(senders), layout)
    for name, values in zip(layout.names, fields):
        entries[name] = values
    previous_keys = np.roll(entries["key"], 1)
    previous_keys[bounds[:-1]] = 0
    entries["key"] -= previous_keys

    planes = np.empty(entries.nbytes, np.uint8)
    for byte_offset, indices in enumerate(_byte_plane_indices(bounds, layout)):
        planes[indices] = entries.view(np.uint8)[byte_offset :: layout.itemsize]
    packed = Texts(planes, bounds * layout.itemsize).to_arrow()
    return pa.table(
        {
            "sender": senders[bounds[:-1]],
            "receiver": receivers[bounds[:-1]],
            "entries": packed,
        }
    )


def _unpack(table: pa.Table, origin_col: str, layout: np.dtype) -> list[np.ndarray]:
    """Unpack rows into per-entry arrays: the ``origin_col`` value, followed by each field of ``layout``."""
    planes, offsets = Texts.of(table["entries"])
    bounds = offsets // layout.itemsize
    entries = np.empty(bounds[-1], layout)
    lengths = np.diff(bounds)
    for byte_offset, indices in enumerate(_byte_plane_indices(bounds, layout)):
        entries.view(np.uint8)[byte_offset :: layout.itemsize] = planes[indices]
    prefix_sums = lengths_to_offsets(entries["key"])
    entries["key"] = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], lengths)
    origins = np.repeat(table[origin_col].to_numpy().astype(np.int64), lengths)
    return [origins, *(entries[name].copy() for name in layout.names)]


def _byte_plane_indices(bounds: np.ndarray, layout: np.dtype) -> Iterator[np.ndarray]:
    """For each byte offset in the layout, yield the index of that byte of every entry in the packed buffer."""
    lengths = np.diff(bounds)
    starts = bounds[:-1] * layout.itemsize
    indices = expand_ranges(starts, starts + lengths)
    strides = np.repeat(lengths, lengths)
    for _ in range(layout.itemsize):
        yield indices
        indices += strides
