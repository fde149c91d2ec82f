"""DuckDB reference queries for the preparation jobs."""

from coppice.datasets import CONNECTIONS, VIEWING
from coppice.plans.common_sql import (
    CLEAN_HISTORY,
    CLEAN_RECORDS,
    MESSAGES,
    parse_flag,
    listed,
    number,
    ratio_or_nan,
    stacked,
)

CLEAN_VIEWING_HISTORY = f"SELECT * FROM {CLEAN_HISTORY}"

CLEAN_CONNECTION_RECORDS = f"SELECT * FROM {CLEAN_RECORDS}"

CAST_VIEWING_FEED = f"""
SELECT delivery_id, {", ".join(f"{number(name)} AS {name}" for name in VIEWING.numbers)},
       {parse_flag("is_active")} AS is_active
FROM viewing_feed
"""

UNION_VIEWING_SOURCES = f"""
SELECT 'viewing_history' AS source, session_id, viewer_id, {listed(VIEWING.columns)} FROM viewing_history
UNION ALL
SELECT 'viewing_feed', session_id, viewer_id, {listed(VIEWING.columns)} FROM viewing_feed
"""

VIEWING_GROWTH_BY_PLAN = f"""
SELECT grouping(subscription_plan) = 1 AS is_total, subscription_plan,
       count(*) FILTER (source = 'viewing_history') AS base_rows,
       count(*) AS expanded_rows,
       {ratio_or_nan("expanded_rows", "base_rows")} AS growth_factor
FROM ({UNION_VIEWING_SOURCES})
GROUP BY ROLLUP (subscription_plan)
"""

STRICT_ASSEMBLY_REJECTS = f"""
SELECT message_id,
       (count(*) FILTER (value IS NULL OR isnan(value)))::INT AS n_missing,
       (count(*) FILTER (isinf(value)))::INT AS n_infinite,
       list(column_name ORDER BY list_position({list(CONNECTIONS.numbers)}, column_name)) AS bad_columns
FROM (SELECT *, {number("raw_text")} AS value FROM {stacked(MESSAGES, CONNECTIONS.numbers, "raw_text")})
WHERE value IS NULL OR NOT isfinite(value)
GROUP BY message_id
"""
