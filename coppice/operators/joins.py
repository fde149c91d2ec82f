"""Skew-tolerant joins of a large DataFrame to a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

BROADCAST_BYTES = 32 * 2**20

# A key with more than this fraction of the rows is hot. There can be at most 1 / HOT_KEY_FRACTION such keys.
HOT_KEY_FRACTION = 0.001
HOT_KEY_SALTS = 512

# Hot keys cannot be detected up front in a stream, so every key gets a small number of salts.
STREAM_SALTS = 16


def table_bytes() -> Column:
    """Return an aggregate expression that estimates a table's size in bytes from its JSON serialization."""
    return zeroifnull(F.sum(octet_length(to_json(struct("*")))))


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Scan a DataFrame to check whether it is small enough to broadcast."""
    return df.agg(table_bytes()).first()[0] <= max_bytes


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: int = BROADCAST_BYTES,
    size_bound: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per join key. The join is null-safe.

    The lookup table is scanned first to estimate its size, so it should be cheap to read. It is broadcast if it fits
    in ``max_bytes``; otherwise a sort-merge join is used, with hot keys salted across tasks. If the :func:`table_bytes`
    of the table or a superset is already known, pass it as ``size_bound``; a bound within ``max_bytes`` skips the scan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup keeps or drops rows of the left side only, so it cannot be a {how} join"
        )
    df = df.withColumn("_key", struct(*keys))
    lookup_df = lookup_df.withColumn("_key", struct(*keys)).drop(*keys)
    if (size_bound is not None and size_bound <= max_bytes) or fits_broadcast(
        lookup_df, max_bytes
    ):
        return df.join(broadcast(lookup_df), "_key", how).drop("_key")

    if df.isStreaming:
        n_salts = lit(STREAM_SALTS)
    else:
        key_hash = xxhash64("_key")
        hot_key_hashes = (
            df.select(key_hash.alias("digest"))
            .freqItems(["digest"], HOT_KEY_FRACTION)
            .first()[0]
        )
        n_salts = when(key_hash.isin(hot_key_hashes), HOT_KEY_SALTS).otherwise(1)
    # Unlike a random salt, the partition ID is deterministic across task retries.
    salted_df = df.withColumn("_salt", spark_partition_id() % n_salts)
    salted_lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(salted_lookup_df.hint("merge"), ["_key", "_salt"], how).drop(
        "_key", "_salt"
    )
