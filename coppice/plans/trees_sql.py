"""DuckDB reference queries that give the exact expected results of the split analysis jobs."""

from coppice.datasets import CONNECTIONS, VIEWING
from coppice.plans.common_sql import CLEAN_HISTORY, CLEAN_RECORDS, stacked

# Moving n rows of a class to the left of a split changes each side's sum of squared class counts by a known delta, so
# cumulative sums of those deltas give both sums at every threshold.
BEST_CONNECTION_SPLITS = f"""
WITH cells AS (
    SELECT column_name AS feature, threshold, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY column_name, label ORDER BY threshold) AS on_left,
           sum(count(*)) OVER (PARTITION BY column_name, label) - on_left AS on_right
    FROM {stacked(CLEAN_RECORDS, CONNECTIONS.numbers, "threshold")}
    GROUP BY column_name, threshold, label),
steps AS (
    SELECT feature, threshold, sum(n) AS n_rows,
           sum(n * (2 * on_left - n)) AS left_step, sum(n * (2 * on_right + n)) AS right_step
    FROM cells
    GROUP BY feature, threshold),
candidates AS (
    SELECT feature, threshold, (sum(n_rows) OVER below)::BIGINT AS n_left, (sum(n_rows) OVER above)::BIGINT AS n_right,
           1 - (sum(left_step) OVER below / n_left + sum(right_step) OVER above / n_right) / (n_left + n_right)
               AS split_gini
    FROM steps
    WINDOW below AS (PARTITION BY feature ORDER BY threshold),
           above AS (PARTITION BY feature ORDER BY threshold ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
tied AS (FROM candidates QUALIFY split_gini <= min(split_gini) OVER (PARTITION BY feature) + 1e-12)
SELECT *
FROM unnest({list(CONNECTIONS.numbers)}) AS names(feature)
LEFT JOIN (FROM tied QUALIFY row_number() OVER (PARTITION BY feature ORDER BY threshold) = 1) USING (feature)
"""

PLAN_COUNTS_BY_CATEGORY = f"""
SELECT column_name, category_value, subscription_plan, count(*) AS n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY column_name, category_value) AS share,
       share * sum(n_rows) OVER (PARTITION BY column_name)
           / sum(n_rows) OVER (PARTITION BY column_name, subscription_plan) AS lift
FROM {stacked(CLEAN_HISTORY, VIEWING.categories)}
GROUP BY column_name, category_value, subscription_plan
"""
