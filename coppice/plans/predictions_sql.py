"""DuckDB reference queries for the model-free accuracy baselines."""

from coppice.datasets import CONNECTIONS, VIEWING
from coppice.plans.common_sql import (
    CLEAN_MESSAGES,
    CLEAN_RECORDS,
    cleaned,
    listed,
    ratio_or_nan,
    stacked,
)
from coppice.specs import FeatureSpec


def _accuracy_bounds_sql(table: str, spec: FeatureSpec) -> str:
    majority_class_count = f"(SELECT max(n) FROM (SELECT count(*) AS n FROM {table} GROUP BY {spec.label}))"
    return f"""
    SELECT '{table}' AS source, coalesce(sum(size), 0)::BIGINT AS n_rows, count(*) AS n_patterns,
           count(*) FILTER (n_classes > 1) AS n_conflicting,
           {ratio_or_nan(majority_class_count, "n_rows")} AS floor_accuracy,
           {ratio_or_nan("sum(best)", "n_rows")} AS ceiling_accuracy
    FROM (
        SELECT sum(n) AS size, max(n) AS best, count(*) AS n_classes
        FROM (SELECT *, count(*) AS n FROM {cleaned(table, spec)} GROUP BY ALL)
        GROUP BY {listed(spec.features)})"""


ACCURACY_FLOOR_AND_CEILING = f"""
{_accuracy_bounds_sql("viewing_history", VIEWING)}
UNION ALL
{_accuracy_bounds_sql("connection_records", CONNECTIONS)}
"""

CATEGORY_BASELINE_ACCURACY = f"""
WITH train AS (SELECT column_name, category_value, label FROM {stacked(CLEAN_RECORDS, CONNECTIONS.categories)}),
feed AS (
    SELECT column_name, category_value, CASE WHEN label IN (SELECT label FROM train) THEN label END AS label
    FROM {stacked(CLEAN_MESSAGES, CONNECTIONS.categories)}),
rules AS (
    SELECT column_name, category_value, label AS predicted, true AS known
    FROM train
    GROUP BY column_name, category_value, label
    QUALIFY row_number() OVER (PARTITION BY column_name, category_value ORDER BY count(*) DESC, label NULLS LAST) = 1),
commonest AS (SELECT label FROM train GROUP BY label ORDER BY count(*) DESC, label NULLS LAST LIMIT 1),
scored AS (
    SELECT column_name, in_train, label IS NOT DISTINCT FROM if(known, predicted, (FROM commonest)) AS hit
    FROM (SELECT *, true AS in_train FROM train UNION ALL SELECT *, false FROM feed)
    LEFT JOIN rules USING (column_name, category_value))
SELECT column_name, count(*) FILTER (in_train) AS train_rows, count(*) FILTER (NOT in_train) AS feed_rows,
       {ratio_or_nan("count(*) FILTER (hit AND in_train)", "train_rows")} AS train_accuracy,
       {ratio_or_nan("count(*) FILTER (hit AND NOT in_train)", "feed_rows * sign(train_rows)")} AS feed_accuracy
FROM unnest({list(CONNECTIONS.categories)}) AS names(column_name)
LEFT JOIN scored USING (column_name)
GROUP BY column_name
"""
