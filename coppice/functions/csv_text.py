"""Expressions that look at one line of CSV text without binding it to a schema."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    concat,
    concat_ws,
    lit,
    ltrim,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    translate,
    when,
)

from coppice.functions.literals import array_literal

# A field and the comma after it. A quoted field may hold commas and backslash-escaped quotes. The quantifiers are
# possessive so that very long fields cannot overflow the stack of the regular-expression engine.
_FIELD_PATTERN = r'(?s)("(?:[^"\\]++|\\.)*+"|[^,]*+),'


def is_blank(line: Column) -> Column:
    """Whether a line is empty or holds only spaces."""
    return ltrim(line) == ""


def is_control_only(line: Column) -> Column:
    """Whether a line is not blank, yet holds nothing but spaces, tabs and other control characters."""
    starts_invisibly = line < "!"  # spares nearly all lines the regular expression
    return starts_invisibly & ~is_blank(line) & ~line.rlike(r"[^\x00-\x20]")


def count_fields(line: Column) -> Column:
    """The number of fields in a line, empty and trailing ones included."""
    commas = octet_length(line) - octet_length(replace(line, lit(",")))
    quote_aware = regexp_count(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), quote_aware).otherwise(commas + 1)


def header_positions(header: Column, columns: Sequence[str]) -> Column:
    """The array of each column's position, from 0, in a header line that names them all."""
    names = _header_names(header, columns)
    return transform(
        _lowercase_names(columns),
        lambda name: (array_position(names, name) - 1).cast("int"),
    )


def header_error(header: Column, columns: Sequence[str]) -> Column:
    """Null if a header line names each column exactly once, or else a text that says which it lacks or repeats."""
    names = _header_names(header, columns)

    def mentions(name: Column) -> Column:
        return size(names) - size(array_remove(names, name))

    lacking = F.filter(_lowercase_names(columns), lambda name: mentions(name) == 0)
    repeated = F.filter(_lowercase_names(columns), lambda name: mentions(name) > 1)
    complaints = [
        when(size(wrong) > 0, concat(lit(f"header {verb} "), array_join(wrong, ", ")))
        for verb, wrong in (("lacks", lacking), ("repeats", repeated))
    ]
    return nullif(concat_ws("; ", *complaints), lit(""))


def _header_names(header: Column, columns: Sequence[str]) -> Column:
    """The array of names in a header line: without quotes, not trimmed, and with the letters of ``columns`` lowered."""
    # The first call of lower() in an executor spends seconds on loading Unicode tables.
    letters = sorted(
        {
            letter
            for name in columns
            for letter in name.lower()
            if len(letter.upper()) == 1
        }
    )
    lowered = translate(header, "".join(letters).upper(), "".join(letters))
    fields = regexp_extract_all(concat(lowered, lit(",")), lit(_FIELD_PATTERN), 1)
    return transform(
        fields, lambda field: regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
    )


def _lowercase_names(columns: Sequence[str]) -> Column:
    return array_literal([name.lower() for name in columns])
