"""DuckDB reference queries for the run log jobs with exact results."""

from coppice.plans.common_sql import RUNS

_LAUNCHES = """(
    SELECT launch_id, CASE WHEN detected_cores > 0 THEN detected_cores ELSE coalesce(fallback_cores, 4) END AS cores,
           greatest(cores::BIGINT * coalesce(tasks_per_core, 2), min_partitions) AS target_partitions
    FROM launch_settings
)"""

RUN_THROUGHPUT = f"""
SELECT run_id, sweep_id, multiplier, size_gb, size_gb / seconds AS gb_per_second, n_rows / seconds AS rows_per_second
FROM {RUNS}
"""

NORMALIZE_RUNS_TO_FIRST = f"""
SELECT run_id, sweep_id, (row_number() OVER sweep)::INT AS run, size_gb,
       size_gb / nullif(first_value(size_gb) OVER sweep, 0) AS size_factor,
       seconds / first_value(seconds) OVER sweep AS time_factor
FROM {RUNS}
WINDOW sweep AS (PARTITION BY sweep_id ORDER BY started_at, run_id)
"""

SWEEP_SCALING_FIT = f"""
SELECT sweep_id, count(size) AS n_runs,
       CASE WHEN count(DISTINCT size) > 1 THEN regr_intercept(seconds, size) END AS overhead_seconds,
       CASE WHEN count(DISTINCT size) > 1 THEN regr_slope(seconds, size) END AS seconds_per_gb,
       CASE WHEN count(DISTINCT size) > 1 THEN regr_slope(ln(seconds), ln(size)) END AS exponent
FROM (SELECT *, CASE WHEN multiplier > 0 AND seconds IS NOT NULL THEN size_gb END AS size FROM {RUNS})
GROUP BY sweep_id
"""

SPEEDUP_BY_CORES = f"""
SELECT multiplier, cores, count(*) AS n_runs, median(seconds) AS median_seconds,
       first_value(median(seconds)) OVER size / median(seconds) AS speedup,
       speedup * first_value(cores) OVER size / cores AS efficiency
FROM {RUNS} JOIN {_LAUNCHES} USING (launch_id)
WHERE seconds IS NOT NULL AND cores > 0
GROUP BY multiplier, cores
WINDOW size AS (PARTITION BY multiplier ORDER BY cores)
"""

LAUNCH_PARTITION_LOAD = f"""
SELECT launch_id, cores, target_partitions, count(run_id) AS n_runs, max(n_rows) AS max_rows,
       CASE WHEN target_partitions > 0 THEN max_rows / target_partitions END AS rows_per_partition
FROM {_LAUNCHES} LEFT JOIN {RUNS} USING (launch_id)
GROUP BY launch_id, cores, target_partitions
"""

UNFINISHED_SWEEPS = f"""
SELECT sweep_id, multiplier, count(run_id) AS n_attempts
FROM (SELECT sweep_id, unnest([1, 2, 4, 8, 16, 32, 64, 128, 256]) AS multiplier FROM fit_runs GROUP BY sweep_id)
LEFT JOIN {RUNS} USING (sweep_id, multiplier)
GROUP BY sweep_id, multiplier
HAVING count(seconds) = 0
"""

SLOW_FIT_RUNS = f"""
SELECT run_id, sweep_id, launch_id, multiplier, fit_seconds,
       median(seconds) OVER (PARTITION BY launch_id, multiplier) AS median_seconds, seconds / median_seconds AS slowdown
FROM {RUNS}
WHERE seconds IS NOT NULL AND launch_id IS NOT NULL
QUALIFY slowdown > 2
"""

FORECAST_FIT_SECONDS = f"""
SELECT launch_id, count(*) AS n_sizes, max(size_gb) AS largest_gb,
       CASE WHEN n_sizes > 1 THEN regr_intercept(median_seconds, size_gb) END AS overhead_seconds,
       CASE WHEN n_sizes > 1 THEN regr_slope(median_seconds, size_gb) END AS seconds_per_gb,
       overhead_seconds + seconds_per_gb * 100 AS forecast_seconds
FROM (
    SELECT launch_id, size_gb, median(seconds) AS median_seconds
    FROM {RUNS}
    WHERE seconds IS NOT NULL AND launch_id IS NOT NULL AND multiplier > 0
    GROUP BY launch_id, size_gb)
GROUP BY launch_id
"""
