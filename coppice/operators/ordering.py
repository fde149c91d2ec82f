"""Running totals, ranks and exact medians within groups of any size.

A window function shuffles each group to a single task. Here the rows are range-partitioned instead, which splits a
large group into consecutive blocks. Each block is aggregated independently, so the group-wide window only processes
one row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from coppice.workspace import checkpoint

# Holds a row's range partition ID. A block is the rows of one group within one range partition.
RANGE_COLUMN = "_range"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
    minima: Sequence[str] = (),
    many_groups: bool = False,
) -> DataFrame:
    """Add running totals of the ``weights`` columns, grouped by ``keys``; null keys form groups too.

    ``<weight>_so_far`` is the inclusive cumulative sum in ``order_by`` order, and ``<weight>_total`` is the group
    total. ``<name>_min`` is the group minimum of each column in ``minima``. The sort key must be unique within a
    group, which always holds once rows with equal values have been aggregated.

    Set ``many_groups`` if most groups are small. Only groups at a range boundary are then aggregated across blocks.
    """
    return running_totals_over_ranges(
        *assign_ranges(df, [*keys, *order_by]),
        keys,
        order_by,
        weights,
        minima,
        many_groups,
    )


def assign_ranges(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Range-partition by ``order_by`` and add the partition ID as ``RANGE_COLUMN``. Also return the partition count."""
    # Range bounds are sampled, so checkpoint to keep the partitioning stable across multiple reads.
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn(RANGE_COLUMN, spark_partition_id())
    )
    return partitioned_df, partitioned_df.rdd.getNumPartitions()


def running_totals_over_ranges(
    partitioned_df: DataFrame,
    n_ranges: int,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
    minima: Sequence[str] = (),
    many_groups: bool = False,
) -> DataFrame:
    """Compute :func:`running_totals` on range-partitioned input, so that several totals can reuse one partitioning.

    The result is partitioned by ``RANGE_COLUMN``, so later aggregates or windows within ranges need no extra shuffle.
    """
    # Prepend an offset row to each block, holding the sum of all preceding blocks and the group-level aggregates.
    group_window = Window.partitionBy(*keys).orderBy(RANGE_COLUMN)
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        (_range_boundary_rows(partitioned_df, keys) if many_groups else partitioned_df)
        .groupBy(RANGE_COLUMN, *keys)
        .agg(
            *(F.sum(name).alias(name) for name in weights),
            *(F.min(name).alias(name) for name in minima),
        )
        .select(
            RANGE_COLUMN,
            *keys,
            lit(True).alias("_opens"),
            *(F.sum(name).over(preceding_blocks).alias(name) for name in weights),
            *(F.sum(name).over(all_blocks).alias(f"{name}_total") for name in weights),
            *(F.min(name).over(all_blocks).alias(f"{name}_min") for name in minima),
        )
    )

    block_window = Window.partitionBy(RANGE_COLUMN, *keys).orderBy(
        desc("_opens"), *order_by
    )
    running_frame = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        f"{name}_so_far": F.sum(name).over(running_frame) for name in weights
    }
    aggs = {f"{name}_total": F.sum(name) for name in weights} | {
        f"{name}_min": F.min(name) for name in minima
    }
    group_stats = {name: first(name).over(running_frame) for name in aggs}
    if many_groups:
        full_frame = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        group_stats = {
            name: coalesce(group_stats[name], agg.over(full_frame))
            for name, agg in aggs.items()
        }
    n_partitions = max(
        n_ranges, partitioned_df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
        .repartitionById(
            n_partitions, RANGE_COLUMN
        )  # Hash partitioning would put several ranges in some tasks
        .withColumns(running_sums | group_stats)
        .filter(isnull("_opens"))
        .drop("_opens")
    )


def _range_boundary_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter to the first and last group of each range, the only groups that can span multiple ranges."""
    key = struct(*keys)
    bounds_df = (
        df.groupBy(RANGE_COLUMN)
        .agg(explode(array(F.min(key), F.max(key))).alias("_group"))
        .drop(RANGE_COLUMN)
    )
    return df.join(
        broadcast(bounds_df), key == col("_group"), "left_semi"
    )  # Broadcasts only two rows per range


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 0,
    weights: Sequence[str] = (),
    minima: Sequence[str] = (),
    many_groups: bool = False,
) -> DataFrame:
    """Add a per-group row number from ``start`` as ``output_col``. See :func:`running_totals` for other arguments."""
    totals_df = running_totals(
        df.withColumn("_one", lit(1)),
        keys,
        order_by,
        ["_one", *weights],
        minima,
        many_groups,
    )
    row_number = (col("_one_so_far") + (start - 1)).cast("int")
    return totals_df.withColumn(output_col, row_number).drop(
        RANGE_COLUMN, "_one", "_one_so_far", "_one_total"
    )


def weighted_median(value_col: str, weight_col: str) -> Column:
    """Return an aggregate for the exact weighted median of :func:`running_totals` output ordered by ``value_col``.

    ``weight_col`` holds each value's frequency. An even total gives the mean of the two middle values, and a zero
    total gives null.
    """
    twice_cumulative = 2 * col(f"{weight_col}_so_far")
    total = col(f"{weight_col}_total")
    lower = F.min(when(twice_cumulative >= total, col(value_col)))
    upper = F.min(when(twice_cumulative > total, col(value_col)))
    return lower / 2 + upper / 2


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return a weighted mean aggregate for :func:`running_totals` output. Weights are normalized to avoid overflow."""
    return F.sum(col(value_col) * try_divide(weight_col, f"{weight_col}_total"))


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the non-null count (``n_values``) and exact ``median`` of ``value_col``, grouped by ``keys``."""
    counts_df = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_n"))
    )
    grouped = running_totals(counts_df, keys, [value_col], ["_n"]).groupBy(*keys)
    return grouped.agg(
        F.sum("_n").alias("n_values"), weighted_median(value_col, "_n").alias("median")
    )
