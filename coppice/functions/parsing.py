"""Lenient string parsing, missing value imputation, and checks on the parsed values.

These expressions never raise on malformed input, even in ANSI mode.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    isnan,
    isnull,
    lit,
    regexp_replace,
    substring,
    when,
    zip_with,
)

from coppice.functions.literals import array_literal

NUMERIC_FILL_VALUE = 0.0
CATEGORY_FILL_VALUE = "unknown"

# Control characters, excluding whitespace.
_CONTROL_CHAR_PATTERN = r"[\x00-\x08\x0E-\x1F\x7F]"


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null if it is not a number.

    Accepts surrounding whitespace, exponents, a ``d`` or ``f`` suffix, ``inf`` and ``nan``. Rejects decimal commas,
    digit separators, units and control characters.
    """
    is_padded = (text < "!") | (
        substring(text, -1, 1) < "!"
    )  # cheap pre-check that skips the regex for most values
    return (
        when(is_padded, _replace_control_chars(text)).otherwise(text).try_cast("double")
    )


def parse_flag(text: Column) -> Column:
    """Parse ``true``, ``t``, ``yes``, ``y`` and ``1`` as true, their opposites as false, and anything else as null.

    Case and surrounding whitespace are ignored.
    """
    return _replace_control_chars(text).try_cast("boolean")


def _replace_control_chars(text: Column) -> Column:
    """Replace control characters with ``?``, since Spark's casts would otherwise trim them like whitespace."""
    return regexp_replace(text, _CONTROL_CHAR_PATTERN, "?")


def fill_number(number: Column, fill_value: float = NUMERIC_FILL_VALUE) -> Column:
    """Replace null and NaN with ``fill_value``. Infinities and outliers are preserved."""
    # Referencing the number more than once makes Spark's codegen extract its parsing into a separate method. With
    # coalesce and nanvl, the code for a few dozen columns exceeds the JIT size limit and runs almost 3x slower.
    return when(is_missing(number), fill_value).otherwise(number)


def clean_number(text: Column) -> Column:
    """Parse a string as a double, replacing missing or unparsable values with ``NUMERIC_FILL_VALUE``."""
    return fill_number(parse_number(text))


def clean_flag(text: Column) -> Column:
    """Encode a flag as 1.0 if true, or 0.0 if false, missing or unparsable."""
    return coalesce(parse_flag(text).cast("double"), lit(NUMERIC_FILL_VALUE))


def clean_category(text: Column) -> Column:
    """Replace null with ``CATEGORY_FILL_VALUE``. All other values, including the empty string, are unchanged."""
    return coalesce(text, lit(CATEGORY_FILL_VALUE))


def is_missing(number: Column) -> Column:
    """Check whether a double is null or NaN."""
    return isnull(number) | isnan(number)


def is_infinite(number: Column) -> Column:
    """Check whether a double is positive or negative infinity. Returns false for null."""
    return F.abs(number).eqNullSafe(math.inf)


def is_finite(number: Column) -> Column:
    """Check whether a double is neither missing nor infinite."""
    return coalesce(F.abs(number) < math.inf, lit(False))


def to_double_array(columns: Sequence[Column | str]) -> Column:
    """Combine the given numeric columns into an array of doubles."""
    return array(*columns).cast("array<double>")


def has_missing(numbers: Column) -> Column:
    """Check whether an array of doubles contains a null or NaN."""
    # array_contains returns null, not false, when the array has a null but no NaN.
    return coalesce(array_contains(numbers, math.nan), lit(True))


def has_infinity(numbers: Column) -> Column:
    """Check whether an array of doubles contains positive or negative infinity."""
    return array_position(numbers, math.inf) + array_position(numbers, -math.inf) > 0


def matching_column_names(
    predicate: Callable[[Column], Column], columns: Sequence[str]
) -> Column:
    """Return an array of the column names whose values satisfy ``predicate``, in the given order."""
    names = zip_with(
        array(*columns),
        array_literal(columns),
        lambda value, name: when(predicate(value), name),
    )
    return array_compact(names.cast("array<string>"))
