"""Bin training rows to one byte per column and compute class histograms from them.

Each partition is packed into compressed blocks, so a pass reads arrays instead of one object per row. Rows are not
deduplicated: each one is packed and counted individually.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, shiftleft

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The number of distinct bins or classes that one byte can encode.
MAX_CODES = 256

_WORD_BITS = 63


class TreeLevel(NamedTuple):
    """One level of a tree. A row at node ``n`` with bin ``b`` in column ``slots[n]`` is routed to ``targets[n, b]``."""

    slots: np.ndarray
    targets: np.ndarray


def bin_numeric_columns(
    df: DataFrame, thresholds: Mapping[str, np.ndarray]
) -> DataFrame:
    """Replace each given column with its bin: the number of its strictly increasing thresholds below the value."""
    bin_columns = {
        name: f"_{name}_bin" for name, edges in thresholds.items() if len(edges)
    }
    # Bucketizer's upper bounds are exclusive, but a bin includes its threshold, so split at the next larger float.
    splits = [
        [-np.inf, *np.nextafter(thresholds[name], np.inf).tolist(), np.inf]
        for name in bin_columns
    ]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(bin_columns),
        outputCols=list(bin_columns.values()),
    )
    bins = {
        name: col(bin_columns[name]) if name in bin_columns else lit(0)
        for name in thresholds
    }
    return (
        (bucketizer.transform(df) if bin_columns else df)
        .withColumns(bins)
        .select(*df.columns)
    )


def pack_rows(binned_df: DataFrame, n_codes: Sequence[int]) -> DataFrame:
    """Pack rows into column-major blocks of ``codes``. Each column must hold integers in ``[0, n_codes[i])``.

    The cost of transferring rows to Python grows with the column count, so codes are bit-packed into longs first.
    """
    words, fields, bit_offset = [], [], _WORD_BITS + 1
    for name, n in zip(binned_df.columns, n_codes, strict=True):
        n_bits = (n - 1).bit_length()
        if bit_offset + n_bits > _WORD_BITS:
            words, bit_offset = [*words, lit(0)], 0
        words[-1] = words[-1].bitwiseOR(shiftleft(floor(name), bit_offset))
        fields.append((len(words) - 1, bit_offset, 2**n_bits - 1))
        bit_offset += n_bits

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if any(word.null_count for word in batch.columns):
                raise ValueError("cannot train on rows with null numbers")
            codes = np.empty((len(fields), batch.num_rows), np.uint8)
            for slot, (word_index, shift, mask) in enumerate(fields):
                codes[slot] = batch[word_index].to_numpy() >> shift & mask
            yield pa.record_batch(
                {
                    "n_rows": [batch.num_rows],
                    "codes": [pa.compress(codes.ravel(), asbytes=True)],
                }
            )

    word_columns = (word.alias(f"word_{i}") for i, word in enumerate(words))
    return binned_df.select(*word_columns).mapInArrow(
        pack_partition, "n_rows long, codes binary"
    )


def count_bins(
    blocks: DataFrame,
    n_bins: Sequence[int],
    n_classes: int,
    levels: Sequence[TreeLevel],
    n_nodes: int,
) -> list[np.ndarray]:
    """Count rows by node, bin and class for each feature. The last column of the blocks holds the class.

    All rows start at node 0 and are routed through ``levels``. Rows that end at index ``n_nodes`` are excluded.
    """
    *offsets, total_bins = np.cumsum([0, *n_bins]).tolist()
    n_cells = n_nodes * n_classes * total_bins

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells + n_classes * total_bins, np.int64)
        for codes in _unpack(batches, len(offsets) + 1):
            base_indices = (
                _traverse_levels(levels, codes) * n_classes + codes[-1]
            ) * total_bins
            for offset, bins in zip(offsets, codes):
                np.add.at(counts[offset:], base_indices + bins, 1)
        nonzero = np.flatnonzero(counts[:n_cells])
        yield pa.record_batch({"cell": nonzero, "n": counts[nonzero]})

    merged = (
        blocks.mapInArrow(count_cells, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(n_cells, np.int64)
    totals[merged["cell"].to_numpy()] = merged["n"].to_numpy()
    return np.split(
        totals.reshape(n_nodes, n_classes, total_bins).swapaxes(1, 2),
        offsets[1:],
        axis=1,
    )


def _unpack(batches: Iterator[pa.RecordBatch], n_columns: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for n_rows, codes in zip(batch["n_rows"].to_pylist(), batch["codes"]):
            yield np.frombuffer(
                pa.decompress(codes.as_buffer(), n_columns * n_rows), np.uint8
            ).reshape(n_columns, -1)


def _traverse_levels(levels: Sequence[TreeLevel], codes: np.ndarray) -> np.ndarray:
    n_rows = codes.shape[1]
    nodes = np.zeros(n_rows, np.intp)
    row_indices = np.arange(n_rows)
    for slots, targets in levels:
        nodes = targets.take(
            nodes * MAX_CODES + codes.take((slots * n_rows).take(nodes) + row_indices)
        )
    return nodes
