"""DuckDB queries over the full feeds that give the expected final tables of the streaming jobs that use no model."""

from coppice.datasets import CONNECTIONS
from coppice.plans.common_sql import (
    CLEAN_DELIVERIES,
    CLEAN_MESSAGES,
    CLEAN_RECORDS,
    MESSAGES,
    RUNS,
    listed,
    number,
    vocabulary,
)

STREAM_CLEAN_VIEWING_FEED = f"SELECT * FROM {CLEAN_DELIVERIES}"

STREAM_CONNECTION_VOCABULARY = f"""
SELECT column_name, category_value, idx, n_rows AS n_messages FROM {vocabulary(CLEAN_MESSAGES, CONNECTIONS.indexed)}
"""

_HAS_UNSEEN_VALUE = " OR ".join(
    f"coalesce({name}, 'unknown') NOT IN (SELECT {name} FROM records)"
    for name in CONNECTIONS.categories
)

STREAM_CONNECTION_FEED_HEALTH = f"""
WITH records AS {CLEAN_RECORDS},
messages AS (
    SELECT received_at, observed_at, [{listed(CONNECTIONS.categories)}] AS categories, {_HAS_UNSEEN_VALUE} AS unseen,
           [{number("raw_text")} FOR raw_text IN [{listed(CONNECTIONS.numbers)}]] AS numbers
    FROM {MESSAGES})
SELECT observed_at::DATE AS observed_day, hour(observed_at)::INT AS observed_hour, count(*) AS n_messages,
       count(*) FILTER (list_count(categories) < len(categories)
                        OR list_bool_or([x IS NULL OR isnan(x) FOR x IN numbers])) AS n_filled,
       count(*) FILTER (list_bool_or([isinf(x) FOR x IN numbers])) AS n_infinite,
       count(*) FILTER (unseen) AS n_unseen,
       count(*) FILTER (received_at > observed_at + INTERVAL 3600 SECONDS) AS n_late
FROM messages
GROUP BY observed_day, observed_hour
"""

STREAM_SWEEP_PROGRESS = f"""
SELECT sweep_id, count(*) AS n_runs, count(seconds) AS n_timed, coalesce(sum(seconds), 0) AS total_seconds,
       last(multiplier ORDER BY started_at, run_id) AS last_multiplier,
       last(seconds ORDER BY started_at, run_id) / first(seconds ORDER BY started_at, run_id) AS time_factor
FROM {RUNS}
GROUP BY sweep_id
"""
