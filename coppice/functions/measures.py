"""Column expressions for ratios, majority votes, and training run size and throughput."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, struct, try_divide, when

# The nominal size of one copy of a sweep's base rows, in gigabytes. It is a convention, not a measurement.
GB_PER_COPY = 0.025


def ratio_or_nan(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or NaN if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(math.nan))


def majority_vote(value: Column, votes: Column) -> Column:
    """Aggregate to the value with the most votes, as a struct of ``value`` and ``votes``. Expects one row per value.

    Ties are broken by the smallest value in code point order. Null is a valid result, but sorts last in ties.
    """
    sort_key = struct(-votes, isnull(value))
    candidate = struct(
        sort_key.alias("standing"), value.alias("value"), votes.alias("votes")
    )
    return F.min(candidate).dropFields("standing")


def nominal_gb(multiplier: Column) -> Column:
    """Return the nominal size in GB of ``multiplier`` copies of the base rows."""
    return multiplier * GB_PER_COPY


def valid_seconds(seconds: Column) -> Column:
    """Return the logged wall time if it is finite and positive, otherwise null (failed run or clock error)."""
    return when((seconds > 0) & (seconds < math.inf), seconds)


def per_second(amount: Column, seconds: Column) -> Column:
    """Return the throughput, or null if the duration is invalid."""
    return amount / valid_seconds(seconds)
