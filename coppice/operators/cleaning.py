"""Parse raw strings into typed features and fill missing values. Cleaning is a projection: no filter, no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, size

from coppice.functions.parsing import (
    CATEGORY_FILL_VALUE,
    NUMERIC_FILL_VALUE,
    clean_category,
    clean_flag,
    clean_number,
    fill_number,
    is_finite,
    is_infinite,
    matching_column_names,
    parse_flag,
    parse_number,
)
from coppice.specs import FeatureSpec


def clean(raw_df: DataFrame, spec: FeatureSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Build the input for training and scoring: the ``keep`` columns, then the ``spec`` columns parsed and filled.

    Flags are replaced by indicator columns, appended at the end. The label is never filled: null is its own class.
    Equivalent to parsing, converting flags and filling in sequence, but runs as a single projection.
    """
    numbers = {name: clean_number(col(name)) for name in spec.numbers}
    categories = {name: clean_category(col(name)) for name in spec.categories}
    indicators = {
        name: clean_flag(col(flag)) for name, flag in zip(spec.indicators, spec.flags)
    }
    return (
        raw_df.select(*keep, *spec.columns)
        .withColumns(numbers | categories | indicators)
        .drop(*spec.flags)
    )


def parse_columns(raw_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Parse numeric columns to doubles and flags to booleans. Invalid values become null and nothing is filled."""
    numbers = {name: parse_number(col(name)) for name in spec.numbers}
    flags = {name: parse_flag(col(name)) for name in spec.flags}
    return raw_df.withColumns(numbers | flags)


def flags_to_indicators(parsed_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Replace each boolean flag with a double column named ``<flag>_num``: 1.0, 0.0 or null."""
    indicators = {
        name: col(flag).cast("double")
        for name, flag in zip(spec.indicators, spec.flags)
    }
    return parsed_df.withColumns(indicators).drop(*spec.flags)


def fill_numbers(
    parsed_df: DataFrame, columns: Sequence[str], fill_value: float = NUMERIC_FILL_VALUE
) -> DataFrame:
    """Replace null and NaN in the given double columns with ``fill_value``."""
    return parsed_df.withColumns(
        {name: fill_number(col(name), fill_value) for name in columns}
    )


def fill_categories(
    df: DataFrame, columns: Sequence[str], fill_value: str = CATEGORY_FILL_VALUE
) -> DataFrame:
    """Replace null in the given string columns with ``fill_value``."""
    return df.fillna(fill_value, subset=list(columns))


def find_invalid_numbers(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the raw rows with a missing or infinite numeric value, which cannot be used for training as they are.

    Adds ``bad_columns``, the affected names in ``columns`` order, and the counts ``n_missing`` and ``n_infinite``.
    """
    return (
        raw_df.filter(exists(array(*columns), _parses_to_invalid))
        .withColumn("bad_columns", matching_column_names(_parses_to_invalid, columns))
        .withColumn("n_infinite", size(F.filter(array(*columns), _parses_to_infinity)))
        .withColumn("n_missing", size("bad_columns") - col("n_infinite"))
    )


def find_infinite_numbers(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return raw rows with infinite values, unusable for training even after cleaning, and list ``bad_columns``."""
    infinite_df = raw_df.filter(exists(array(*columns), _parses_to_infinity))
    return infinite_df.withColumn(
        "bad_columns", matching_column_names(_parses_to_infinity, columns)
    )


def _parses_to_invalid(text: Column) -> Column:
    return ~is_finite(parse_number(text))


def _parses_to_infinity(text: Column) -> Column:
    return is_infinite(parse_number(text))
