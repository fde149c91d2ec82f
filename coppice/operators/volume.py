"""Replicating, sampling and repartitioning DataFrames."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftright,
    zeroifnull,
)

from coppice.functions.measures import ratio_or_nan
from coppice.specs import Parallelism
from coppice.workspace import checkpoint

# Maximum length of the arrays exploded into row copies, regardless of how many copies are requested.
_COPIES_PER_ARRAY = 1024

# With this many batches per partition, a difference of one batch causes negligible skew.
_BATCHES_PER_PARTITION = 100

# Each pass of the key search narrows the range by this many bits.
_SEARCH_BITS = 12


def rebalance(df: DataFrame, parallelism: Parallelism = Parallelism()) -> DataFrame:
    """Repartition round-robin into evenly sized partitions. There is no partition key, so values cannot cause skew."""
    return df.repartition(parallelism.partitions(df.sparkSession))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a scanned table has at least one partition per core, shuffling only if it has fewer."""
    cores = Parallelism().available_cores(df.sparkSession)
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def replicate(df: DataFrame, copies: int) -> DataFrame:
    """Repeat every row ``copies`` times, in one scan and without a shuffle or a join."""
    return expand_batches(df.withColumn("_lot", lit(0)), 1, copies)


def replicate_balanced(
    df: DataFrame, n_rows: int, copies: int, parallelism: Parallelism = Parallelism()
) -> DataFrame:
    """Replicate a table of ``n_rows`` rows into evenly sized partitions.

    Each row's copies are split into one or more batches, which are repartitioned before being expanded, so the copies
    themselves are never shuffled.
    """
    n_batches = lots_per_row(n_rows, copies, parallelism.partitions(df.sparkSession))
    return expand_batches(
        distribute_batches(df, n_batches, parallelism), n_batches, copies
    )


def lots_per_row(n_rows: int, copies: int, n_partitions: int) -> int:
    """Return the number of batches to split each row's copies into to balance the partitions."""
    return max(
        1,
        min(copies, math.ceil(_BATCHES_PER_PARTITION * n_partitions / max(n_rows, 1))),
    )


def distribute_batches(
    df: DataFrame, n_batches: int, parallelism: Parallelism
) -> DataFrame:
    """Explode each row into one row per batch and repartition evenly."""
    return rebalance(
        df.withColumn("_lot", explode(sequence(lit(0), lit(n_batches - 1)))),
        parallelism,
    )


def expand_batches(df: DataFrame, n_batches: int, copies: int) -> DataFrame:
    """Explode each batch into its share of the row's ``copies``, without a shuffle."""
    if copies < 0:
        raise ValueError(f"cannot make {copies} copies")
    batch_size = floor((copies + col("_lot").cast("long")) / n_batches)
    if copies > n_batches * _COPIES_PER_ARRAY:
        df = df.withColumn(
            "_owed", explode(sequence(batch_size, lit(1), lit(-_COPIES_PER_ARRAY)))
        )
        batch_size = least("_owed", lit(_COPIES_PER_ARRAY))
    replicated_df = df.withColumn(
        "_copy", explode(array_repeat(lit(0), batch_size.cast("int")))
    )
    return replicated_df.drop("_lot", "_owed", "_copy")


def take_arbitrary_rows(df: DataFrame, n_rows: int, limit: int) -> DataFrame:
    """Return up to ``limit`` arbitrary rows from a table of ``n_rows`` rows, checkpointed so that reads are consistent.

    A plain limit would send ``limit`` rows from every partition to a single task. Sampling first, with a margin of ten
    standard deviations, sends only slightly more than ``limit`` rows in total.
    """
    if n_rows <= limit:
        return checkpoint(df)
    fraction = min(1.0, (limit + 10 * math.sqrt(limit) + 100) / n_rows)
    return checkpoint(df.sample(fraction=fraction, seed=0).limit(limit))


def nth_smallest(df: DataFrame, key: str, n: int) -> int | None:
    """Return the ``n``-th smallest value of an integer column, its maximum if it has fewer, or None if it has none.

    To avoid sorting the data, each pass counts the keys in a few thousand equal-width buckets and narrows the search
    to the bucket containing the result. File statistics let later passes skip data outside that bucket.
    """
    if n < 1:
        raise ValueError(f"n counts from 1, not from {n}")
    keys_df = df.select(col(key).cast("bigint").alias("key"))
    count, low, high = keys_df.agg(F.count("key"), F.min("key"), F.max("key")).first()
    while n < count and low < high:
        shift = max((high - low).bit_length() - _SEARCH_BITS, 0)
        histogram_df = (
            keys_df.filter(col("key").between(low, high))
            .groupBy(shiftright("key", shift))
            .agg(F.count("key"), F.min("key"), F.max("key"))
        )
        for _, count, low, high in sorted(histogram_df.collect()):
            if n <= count:
                break
            n -= count
    return high


def first_n_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the smallest values of a unique integer key, via a filter pushed down to the scan."""
    return df.filter(col(key) <= nth_smallest(df, key, n))


def row_count_growth(base: DataFrame, added: DataFrame, by: str) -> DataFrame:
    """Count rows before and after appending ``added`` to ``base``, for each value of ``by`` and in a grand total row.

    ``growth_factor`` is NaN where the base count is zero.
    """
    df = base.select(by, lit(True).alias("in_base")).unionByName(
        added.select(by, lit(False).alias("in_base"))
    )
    counts_df = df.groupBy(by).agg(
        count_if("in_base").alias("base_rows"), F.count("*").alias("expanded_rows")
    )
    total_df = counts_df.agg(
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("base_rows", "expanded_rows")
        )
    )
    return (
        counts_df.select(lit(False).alias("is_total"), "*")
        .unionByName(
            total_df.withColumn("is_total", lit(True)), allowMissingColumns=True
        )
        .withColumn("growth_factor", ratio_or_nan("expanded_rows", "base_rows"))
    )
