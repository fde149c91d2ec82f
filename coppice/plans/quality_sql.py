"""DuckDB reference queries for the data quality jobs with exact results."""

from coppice.datasets import CONNECTIONS, VIEWING
from coppice.plans.common_sql import cleaned, parse_flag, listed, number, stacked
from coppice.specs import FeatureSpec


def _file_audit_sql(table: str, accept_condition: str, header_lines: int) -> str:
    return rf"""
    SELECT '{table}' AS source, file_id, coalesce({accept_condition}, false) AS accepted, len(first_fields)::INT AS n_fields,
           count(*) AS n_lines,
           count(*) - count(fields) AS n_blank,
           greatest(count(fields) - {header_lines}, 0) AS n_records,
           count(*) FILTER (len(fields) < len(first_fields)) AS n_short,
           count(*) FILTER (len(fields) > len(first_fields)) AS n_long
    FROM (
        SELECT *, arg_min(fields, line_no) FILTER (fields IS NOT NULL) OVER (PARTITION BY file_id) AS first_fields
        FROM (
            SELECT *, CASE WHEN ltrim(line, ' ') <> ''
                           THEN regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1) END AS fields
            FROM {table}))
    GROUP BY file_id, first_fields"""


_HEADER_IS_COMPLETE = " AND ".join(
    f"""len([field FOR field IN first_fields IF lower(field) IN ('{name}', '"{name}"')]) = 1"""
    for name in VIEWING.columns
)

AUDIT_CSV_FILES = f"""
{_file_audit_sql("viewing_lines", _HEADER_IS_COMPLETE, header_lines=1)}
UNION ALL
{_file_audit_sql("connection_lines", "len(first_fields) = 42", header_lines=0)}
"""


def _missing_values_sql(table: str, spec: FeatureSpec) -> str:
    return f"""
    SELECT '{table}' AS source, column_name, count(present) AS n_rows,
           count(present) - count(raw_text) AS n_null,
           count(raw_text) FILTER (value IS NULL AND column_name NOT IN {list(spec.indexed)}) AS n_unparsable,
           count(*) FILTER (isnan(value)) AS n_nan,
           count(*) FILTER (isinf(value)) AS n_infinite,
           if(column_name = '{spec.label}', 0, n_null + n_unparsable + n_nan) AS n_filled,
           count(*) FILTER (value = 0 OR raw_text = 'unknown' AND column_name IN {list(spec.categories)})
               AS n_like_filler
    FROM unnest({list(spec.columns)}) AS names(column_name)
    LEFT JOIN (
        SELECT column_name, raw_text, true AS present,
               CASE WHEN column_name IN {list(spec.numbers)} THEN {number("raw_text")}
                    WHEN column_name NOT IN {list(spec.indexed)} THEN ({parse_flag("raw_text")})::DOUBLE END AS value
        FROM {stacked(table, spec.columns, "raw_text")}) USING (column_name)
    GROUP BY column_name"""


MISSING_VALUE_REPORT = f"""
{_missing_values_sql("viewing_history", VIEWING)}
UNION ALL
{_missing_values_sql("connection_records", CONNECTIONS)}
"""

TOP_UNPARSABLE_TEXTS = f"""
SELECT source, column_name,
       (row_number() OVER (PARTITION BY source, column_name ORDER BY count(*) DESC, raw_text))::INT AS place,
       raw_text, count(*) AS n_rows
FROM (
    SELECT 'viewing_history' AS source, column_name, raw_text
    FROM {stacked("viewing_history", VIEWING.numbers, "raw_text")}
    UNION ALL
    SELECT 'connection_records', column_name, raw_text
    FROM {stacked("connection_records", CONNECTIONS.numbers, "raw_text")})
WHERE raw_text IS NOT NULL AND {number("raw_text")} IS NULL
GROUP BY source, column_name, raw_text
QUALIFY place <= 10
"""

ACTIVE_FLAG_SPELLINGS = f"""
SELECT is_active AS raw_text, {parse_flag("is_active")} AS parsed, coalesce(parsed, false)::DOUBLE AS is_active_num,
       count(*) AS n_rows
FROM viewing_history
GROUP BY is_active
"""

ZERO_FILL_EFFECT = f"""
SELECT subscription_plan, column_name, count(finite) AS n_present, count(filled) - count(finite) AS n_filled,
       avg(finite) AS mean_before, avg(filled) AS mean_after,
       median(finite) AS median_before, median(filled) AS median_after
FROM (
    SELECT subscription_plan, column_name, {number("raw_text")} AS value,
           CASE WHEN isfinite(value) THEN value END AS finite,
           CASE WHEN isinf(value) THEN NULL ELSE coalesce(finite, 0) END AS filled
    FROM {stacked("viewing_history", VIEWING.numbers, "raw_text")})
GROUP BY subscription_plan, column_name
"""


def _fit_readiness_sql(table: str, spec: FeatureSpec, max_bins: int) -> str:
    string_features = f"(SELECT COLUMNS(*)::VARCHAR FROM (SELECT {listed(spec.features)} FROM {cleaned(table, spec)}))"
    return f"""
    SELECT '{table}' AS source, column_name AS feature,
           CASE WHEN column_name IN {list(spec.categories)} THEN count(DISTINCT value) + 1 END AS bins_needed,
           least(count(value), {max_bins})::INT AS bins_allowed,
           count(*) FILTER (value IN ('inf', '-inf') AND column_name NOT IN {list(spec.categories)}) AS n_infinite,
           count(value) > 0 AND n_infinite = 0 AND coalesce(bins_needed <= bins_allowed, true) AS ready
    FROM unnest({list(spec.features)}) AS names(column_name)
    LEFT JOIN {stacked(string_features, spec.features, "value")} USING (column_name)
    GROUP BY column_name"""


CHECK_FIT_READINESS = f"""
{_fit_readiness_sql("viewing_history", VIEWING, 32)}
UNION ALL
{_fit_readiness_sql("viewing_feed", VIEWING, 32)}
UNION ALL
{_fit_readiness_sql("connection_records", CONNECTIONS, 64)}
UNION ALL
{_fit_readiness_sql("connection_feed", CONNECTIONS, 64)}
"""


def _feature_drift_sql(feature: str) -> str:
    """Build a query comparing each day's feature distribution with the history, over all values in either table.

    Uses total variation distance for categorical features and the Kolmogorov-Smirnov statistic otherwise.
    """
    if feature in VIEWING.categories:
        diff_expr = "gain"
        distance_expr = "sum(abs(gap)) / 2"
    else:
        diff_expr = "sum(gain) OVER (PARTITION BY received_day ORDER BY value)"
        distance_expr = "max(abs(gap))"
    return f"""
    SELECT received_day, '{feature}' AS feature, n_rows, {distance_expr} AS distance FROM (
        SELECT received_day, n_rows, {diff_expr} AS gap FROM (
            SELECT *,
                coalesce(n_fed, 0) / n_rows - coalesce(n_known, 0) / (SELECT nullif(count(*), 0) FROM history) AS gain
            FROM (SELECT received_day, count(*) AS n_rows FROM feed GROUP BY ALL)
            CROSS JOIN (SELECT "{feature}" AS value FROM history UNION SELECT "{feature}" FROM feed)
            LEFT JOIN (SELECT "{feature}" AS value, count(*) AS n_known FROM history GROUP BY ALL) USING (value)
            LEFT JOIN (
                SELECT received_day, "{feature}" AS value, count(*) AS n_fed FROM feed GROUP BY ALL
            ) USING (received_day, value)
        )
    ) GROUP BY ALL"""


VIEWING_FEATURE_DRIFT = f"""
WITH history AS (SELECT * FROM {cleaned("viewing_history", VIEWING)}),
feed AS (SELECT *, received_at::DATE AS received_day FROM {cleaned("viewing_feed", VIEWING, "received_at")})
{" UNION ALL ".join(map(_feature_drift_sql, VIEWING.features))}
"""
