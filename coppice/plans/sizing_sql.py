"""DuckDB reference queries for the load-test table jobs with exact results."""

from coppice.datasets import CONNECTIONS
from coppice.plans.common_sql import CLEAN_HISTORY, CLEAN_RECORDS, stacked

REPLICATE_VIEWING_HISTORY = (
    f"SELECT *, 32 * count(*) AS copies FROM {CLEAN_HISTORY} GROUP BY ALL"
)

REPLICATE_CONNECTION_RECORDS = " UNION ALL ".join(
    ["SELECT * FROM connection_records"] * 4
)

CONNECTION_BASE_ROWS = f"SELECT * FROM {CLEAN_RECORDS} ORDER BY record_id LIMIT 50000"

BASE_ROWS_COVERAGE = f"""
WITH marked AS (SELECT *, row_number() OVER (ORDER BY record_id) <= 50000 AS in_base FROM {CLEAN_RECORDS})
SELECT column_name, category_value, count(*) AS n_all, count(*) FILTER (in_base) AS n_base,
       n_all / (SELECT count(*) FROM marked) AS share_all,
       n_base / (SELECT count(*) FROM marked WHERE in_base) AS share_base
FROM {stacked("marked", CONNECTIONS.indexed)}
GROUP BY column_name, category_value
"""
