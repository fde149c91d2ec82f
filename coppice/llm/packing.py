"""Pack documents into training sequences of several lengths and group them into load-balanced steps.

Attention cost is quadratic in piece length, so a step that mixes long documents with many short ones leaves most
devices idle. Following hierarchical balance packing (Yao et al., 2025), documents are routed to the smallest context
size that fits them, longer tiers are packed first and backfilled from shorter ones, and each step contains only
sequences from one tier with similar cost.

Each task packs its own documents in pools of a few megabytes, so token ids are never shuffled. Steps are assigned
across the whole corpus using one small metadata row per sequence.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, floor, least, lit, struct, when

from coppice.llm.arrays import slice_by_bytes
from coppice.llm.frames import select_id_and_text, materialize
from coppice.llm.tokenizing import ENCODED_BYTES, shared_encoder
from coppice.operators.ordering import running_totals
from coppice.workspace import resolve_output_folder

_PIECES_SCHEMA = "doc_id long, pack_id long, window long, offset long, start long, length long, doc_tokens long, ids binary"


@dataclass(frozen=True)
class PackingPlan:
    """Context sizes and the number of devices per step. Each device's token budget is the largest context size."""

    tiers: tuple[int, ...] = (512, 1024, 2048)
    devices: int = 8

    def __post_init__(self):
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError(f"tiers must be positive and rising, not {self.tiers}")
        if self.devices < 1:
            raise ValueError(f"a step needs at least one device, not {self.devices}")

    def sequences_per_step(self, window: int) -> int:
        return self.devices * (self.tiers[-1] // window)


class PackedCorpus(NamedTuple):
    """Two materialised tables with ``pack_id`` as their join key.

    ``pieces`` has one row per document piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``offset`` in a sequence of size ``window``, and its token ``ids`` as little-endian
    uint32 values. ``sequences`` has one row per sequence: ``sequence_id`` and ``step`` (both zero-based and
    contiguous), the assigned ``device``, and its ``window``, ``n_tokens`` and attention ``cost``.
    """

    pieces: DataFrame
    sequences: DataFrame


class Piece(NamedTuple):
    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    plan: PackingPlan = PackingPlan(),
    output: str | None = None,
) -> PackedCorpus:
    """Encode each full text with the ``tokenizer`` file, append ``end_id``, and pack the tokens into sequences.

    Every token belongs to exactly one piece. Every sequence fills its tier exactly, except the last in a pool, which
    is padded to the largest tier. Null text is treated as empty and yields only ``end_id``. Each row is a separate
    document, even if its id is null or duplicated. Other columns are ignored, and empty input produces empty tables.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for pool in slice_by_bytes(batch["text"], ENCODED_BYTES):
                ids, offsets = encoder.get().encode(batch["text"][pool], end_id)
                sequences = list(pack_pool(np.diff(offsets).tolist(), plan.tiers))
                yield _build_piece_batch(
                    sequences,
                    next_id,
                    batch["doc_id"][pool],
                    ids.astype("<u4"),
                    offsets.tolist(),
                )
                next_id += len(sequences)

    output_dir = resolve_output_folder(docs.sparkSession, output)
    pieces_df = materialize(
        select_id_and_text(docs).mapInArrow(pack_partition, _PIECES_SCHEMA),
        f"{output_dir}/pieces",
    )
    return PackedCorpus(
        pieces_df,
        materialize(balance_steps(pieces_df, plan), f"{output_dir}/sequences"),
    )


def pack_pool(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Bin-pack documents of the given lengths, yielding each sequence's window size and pieces.

    Each sequence is filled greedily with the longest pending piece that fits, first from its own tier and then from
    shorter ones. Only when nothing fits the remaining space is a piece split. The shortest is chosen because it has
    the least context to lose.
    """
    queues = [[] for _ in tiers]

    def enqueue(piece: Piece) -> None:
        insort(queues[bisect_left(tiers, piece.length)], piece)

    for doc_index, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            enqueue(Piece(min(tiers[-1], length - start), doc_index, start))

    for tier_index in reversed(range(len(tiers))):
        while queues[tier_index]:
            pieces, remaining = [], tiers[tier_index]
            for queue in queues[tier_index::-1]:
                while n_candidates := bisect_left(queue, (remaining + 1,)):
                    pieces.append(queue.pop(n_candidates - 1))
                    remaining -= pieces[-1].length
            if remaining and any(queues):
                length, doc_index, start = next(filter(None, queues)).pop(0)
                pieces.append(Piece(remaining, doc_index, start))
                enqueue(Piece(length - remaining, doc_index, start + remaining))
                remaining = 0
            yield (tiers[-1] if remaining else tiers[tier_index]), pieces


def balance_steps(pieces_df: DataFrame, plan: PackingPlan) -> DataFrame:
    """Sort each tier's sequences by cost, batch them into steps, and assign them to devices in zigzag order."""
    sequences_df = pieces_df.groupBy("pack_id", "window").agg(
        F.sum("length").alias("n_tokens"),
        F.sum(col("length") * col("length")).alias("cost"),
        lit(1).alias("one"),
    )
    counts_by_tier = dict(
        pieces_df.filter(col("offset") == 0).groupBy("window").count().collect()
    )
    ranked_df = running_totals(
        sequences_df, ["window"], [desc("cost"), "pack_id"], ["one"]
    )
    rank = col("one_so_far") - 1

    tier_cases, n_sequences, n_steps = [], 0, 0
    for window in reversed(plan.tiers):
        size = plan.sequences_per_step(window)
        count = counts_by_tier.get(window, 0)
        id_struct = struct(
            (rank + n_sequences).alias("sequence_id"),
            (floor(rank / size) + n_steps).alias("step"),
        )
        tier_cases.append(when(col("window") == window, id_struct))
        n_sequences += count
        n_steps += -(-count // size)

    cycle_position = rank % (2 * plan.devices)
    device = least(cycle_position, 2 * plan.devices - 1 - cycle_position).alias(
        "device"
    )
    assigned_df = ranked_df.withColumn("numbers", coalesce(*tier_cases))
    return assigned_df.select(
        "pack_id", "numbers.*", device, "window", "n_tokens", "cost"
    )


def _build_piece_batch(
    sequences: list[tuple[int, list[Piece]]],
    first_id: int,
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: list[int],
) -> pa.RecordBatch:
    doc_indices, metadata, payloads = [], [], []
    for pack_id, (window, pieces) in enumerate(sequences, first_id):
        offset = 0
        for length, doc_index, start in pieces:
            tokens = ids[offsets[doc_index] : offsets[doc_index + 1]]
            doc_indices.append(doc_index)
            metadata.append((pack_id, window, offset, start, length, len(tokens)))
            payloads.append(tokens[start : start + length].tobytes())
            offset += length
    columns = dict(
        zip(
            ("pack_id", "window", "offset", "start", "length", "doc_tokens"),
            np.array(metadata).T,
        )
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            **columns,
            "ids": pa.array(payloads, pa.binary()),
        }
    )
