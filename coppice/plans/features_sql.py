"""DuckDB reference queries for the vocabulary and feature jobs."""

from coppice.datasets import CONNECTIONS, VIEWING
from coppice.plans.common_sql import (
    CLEAN_DELIVERIES,
    CLEAN_HISTORY,
    CLEAN_MESSAGES,
    CLEAN_RECORDS,
    parse_flag,
    index,
    listed,
    number,
    stacked,
    vocabulary,
)
from coppice.specs import FeatureSpec

VIEWING_CATEGORY_VOCABULARY = (
    f"SELECT * FROM {vocabulary(CLEAN_HISTORY, VIEWING.categories)}"
)

CONNECTION_LABEL_CLASSES = f"""
SELECT *, n_rows / nullif((SELECT count(*) FROM connection_records), 0) AS share
FROM (
    SELECT idx AS label_idx, category_value AS label, n_rows FROM {vocabulary("connection_records", ["label"])}
    UNION ALL
    SELECT count(DISTINCT label)::INT, NULL, count(*) - count(label) FROM connection_records)
"""

ENCODE_VIEWING_FEED = f"""
WITH vocabulary AS {vocabulary(CLEAN_HISTORY, VIEWING.indexed)}
SELECT delivery_id, {", ".join(f"{index(name)} AS {name}_idx" for name in VIEWING.indexed)}
FROM {CLEAN_DELIVERIES}
"""

UNSEEN_CONNECTION_VALUES = f"""
WITH vocabulary AS {vocabulary(CLEAN_RECORDS, CONNECTIONS.indexed)}
SELECT column_name, category_value,
       (SELECT count(*)::INT FROM vocabulary WHERE column_name = arrivals.column_name) AS spare_idx,
       count(*) AS n_messages, min(message_id) AS first_message_id
FROM {stacked(CLEAN_MESSAGES, CONNECTIONS.indexed)} AS arrivals
ANTI JOIN vocabulary USING (column_name, category_value)
WHERE category_value IS NOT NULL
GROUP BY column_name, category_value
"""


def _training_table_sql(table: str, key: str, spec: FeatureSpec) -> str:
    return f"""
    WITH vocabulary AS {vocabulary(table, spec.indexed)}
    SELECT {key}, {index(spec.label)} AS label_idx,
           [{", ".join(map(index, spec.categories))}, {listed(spec.numeric_features)}]::DOUBLE[] AS features
    FROM {table}"""


ASSEMBLE_VIEWING_FEATURES = _training_table_sql(CLEAN_HISTORY, "session_id", VIEWING)

ASSEMBLE_CONNECTION_FEATURES = _training_table_sql(
    CLEAN_RECORDS, "record_id", CONNECTIONS
)

ASSEMBLE_VIEWING_LENIENT = f"""
WITH vocabulary AS {vocabulary("viewing_history", VIEWING.categories)},
slots AS (
    SELECT delivery_id,
           [{", ".join(map(index, VIEWING.categories))}, {", ".join(map(number, VIEWING.numbers))},
            ({parse_flag("is_active")})::DOUBLE]::DOUBLE[] AS parsed
    FROM viewing_feed)
SELECT delivery_id, [coalesce(slot, 'NaN'::DOUBLE) FOR slot IN parsed] AS features,
       len([slot FOR slot IN parsed IF slot IS NULL OR isnan(slot)])::INT AS n_missing
FROM slots
"""
