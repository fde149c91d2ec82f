"""DuckDB reference queries for the expected contents of the stored tables after the full feed is merged."""

from coppice.datasets import CONNECTIONS, VIEWING
from coppice.plans.common_sql import CLEAN_MESSAGES, CLEAN_RECORDS, listed, vocabulary

MERGE_VIEWING_FEED = f"""
SELECT session_id, delivery_id, viewer_id, {listed(VIEWING.columns)}
FROM viewing_feed
WHERE session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC, delivery_id DESC) = 1
UNION ALL
SELECT session_id, NULL, viewer_id, {listed(VIEWING.columns)}
FROM viewing_history ANTI JOIN viewing_feed USING (session_id)
"""

REFRESH_CONNECTION_VOCABULARY = f"""
WITH everything AS (FROM {CLEAN_RECORDS} UNION ALL FROM {CLEAN_MESSAGES})
SELECT column_name, category_value, coalesce(earlier.n_rows, 0) AS old_rows, later.n_rows AS new_rows,
       earlier.idx AS old_idx, later.idx AS new_idx, earlier.idx IS DISTINCT FROM later.idx AS moved
FROM {vocabulary("everything", CONNECTIONS.indexed)} AS later
LEFT JOIN {vocabulary(CLEAN_RECORDS, CONNECTIONS.indexed)} AS earlier USING (column_name, category_value)
"""
