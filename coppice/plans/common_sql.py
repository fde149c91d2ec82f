"""Parsing, cleaning and indexing rules in DuckDB SQL, written explicitly to avoid relying on either engine's casts."""

from collections.abc import Iterable

from coppice.datasets import CONNECTIONS, VIEWING
from coppice.specs import FeatureSpec

_WHITESPACE_PATTERN = "[[:space:]]*"


def listed(columns: Iterable[str]) -> str:
    """Build a comma-separated list of quoted column names."""
    return ", ".join(f'"{name}"' for name in columns)


def number(text: str) -> str:
    """Build an expression that parses ``text`` as a double, or yields null if it is invalid."""
    return rf"""CASE
        WHEN regexp_full_match({text}, '(?i){_WHITESPACE_PATTERN}[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?{_WHITESPACE_PATTERN}')
            THEN regexp_replace({text}, '[dDfF[:space:]]', '', 'g')::DOUBLE
        WHEN regexp_full_match({text}, '(?i){_WHITESPACE_PATTERN}([+-]?inf(inity)?|nan){_WHITESPACE_PATTERN}')
            THEN regexp_replace({text}, '[+[:space:]]', '', 'g')::DOUBLE
    END"""


def parse_flag(text: str) -> str:
    """Build an expression that parses ``text`` as a boolean, or yields null if it is invalid."""
    return f"""CASE
        WHEN regexp_full_match(lower({text}), '{_WHITESPACE_PATTERN}(true|t|yes|y|1){_WHITESPACE_PATTERN}') THEN true
        WHEN regexp_full_match(lower({text}), '{_WHITESPACE_PATTERN}(false|f|no|n|0){_WHITESPACE_PATTERN}') THEN false
    END"""


def cleaned(table: str, spec: FeatureSpec, *keep: str) -> str:
    """Build a subquery that cleans ``table`` according to ``spec``."""

    def clean_column(name: str) -> str:
        quoted = listed([name])
        if name in spec.numbers:
            return f"coalesce(nullif({number(quoted)}, 'NaN'::DOUBLE), 0) AS {quoted}"
        if name in spec.categories:
            return f"coalesce({quoted}, 'unknown') AS {quoted}"
        if name in spec.flags:
            return f"coalesce({parse_flag(quoted)}, false)::DOUBLE AS {name}_num"
        return quoted

    return (
        f"(SELECT {', '.join(map(clean_column, (*keep, *spec.columns)))} FROM {table})"
    )


def stacked(
    table: str, columns: Iterable[str], value_col: str = "category_value"
) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``value_col``, keeping the other columns."""
    return f"(FROM {table} UNPIVOT INCLUDE NULLS ({value_col} FOR column_name IN ({listed(columns)})))"


def vocabulary(table: str, columns: Iterable[str]) -> str:
    """Build a subquery for the index and row count of every non-null value."""
    return f"""(
        SELECT column_name, category_value,
               (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category_value) - 1)::INT AS idx,
               count(*) AS n_rows
        FROM {stacked(table, columns)}
        WHERE category_value IS NOT NULL
        GROUP BY column_name, category_value
    )"""


def index(column: str) -> str:
    """Build an expression that looks up a value's index in the ``vocabulary`` relation, or yields the spare index."""
    return f"""coalesce(
        (SELECT idx FROM vocabulary WHERE column_name = '{column}' AND category_value = "{column}"),
        (SELECT count(*)::INT FROM vocabulary WHERE column_name = '{column}'))"""


def ratio_or_nan(numerator: str, denominator: str) -> str:
    """Build a division expression that yields NaN if the denominator is zero or either operand is null."""
    return f"coalesce({numerator} / nullif({denominator}, 0), 'NaN'::DOUBLE)"


CLEAN_HISTORY = cleaned("viewing_history", VIEWING, "session_id")
CLEAN_DELIVERIES = cleaned("viewing_feed", VIEWING, "delivery_id", "session_id")
CLEAN_RECORDS = cleaned("connection_records", CONNECTIONS, "record_id")
MESSAGES = "(SELECT DISTINCT * FROM connection_feed)"
CLEAN_MESSAGES = cleaned(MESSAGES, CONNECTIONS, "message_id")

RUNS = """(
    SELECT DISTINCT *, 0.025::DOUBLE * multiplier AS size_gb,
           CASE WHEN isfinite(fit_seconds) AND fit_seconds > 0 THEN fit_seconds END AS seconds
    FROM fit_runs
)"""
