"""Capacity planning jobs that analyze the run log of past scaling sweeps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from coppice.functions.measures import valid_seconds
from coppice.operators.joins import lookup_join
from coppice.operators.ordering import exact_medians
from coppice.operators.scaling import (
    FULL_SWEEP,
    with_scaling_factors,
    fit_scaling_models,
    with_throughput,
)
from coppice.sources.tables import read_table
from coppice.specs import FALLBACK_CORES, TASKS_PER_CORE
from coppice.workspace import checkpoint

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def _read_distinct_runs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read and deduplicate the run log. Rows sharing a ``run_id`` are always identical; retries get a new ID."""
    return read_table(spark, data_dir, "fit_runs").select("run_id", *columns).distinct()


def _has_valid_fit_time() -> Column:
    return valid_seconds(col("fit_seconds")).isNotNull()


def _median_fit_times(timed_runs: DataFrame, keys: list[str]) -> DataFrame:
    return exact_medians(timed_runs, keys, "fit_seconds").toDF(
        *keys, "n_runs", "median_seconds"
    )


def _read_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective ``cores`` and ``target_partitions`` for each cluster configuration."""
    detected_cores = when(col("detected_cores") > 0, col("detected_cores"))
    cores = coalesce(detected_cores, "fallback_cores", lit(FALLBACK_CORES))
    n_tasks = cores.cast("long") * coalesce("tasks_per_core", lit(TASKS_PER_CORE))
    return read_table(spark, data_dir, "launch_settings").select(
        "launch_id",
        cores.alias("cores"),
        greatest(n_tasks, "min_partitions").alias("target_partitions"),
    )


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nominal data size and training throughput of each logged run."""
    runs = _read_distinct_runs(
        spark, data_dir, "sweep_id", "multiplier", "n_rows", "fit_seconds"
    )
    return with_throughput(runs).drop("n_rows", "fit_seconds")


def normalize_runs_to_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sweep's scaling curves: data size and fit time normalized to its earliest run."""
    runs = _read_distinct_runs(
        spark, data_dir, "sweep_id", "started_at", "multiplier", "fit_seconds"
    )
    curves = with_scaling_factors(runs, ["sweep_id"], ["started_at", "run_id"])
    return curves.select(
        "run_id", "sweep_id", "run", "size_gb", "size_factor", "time_factor"
    )


def sweep_scaling_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sweep's fixed overhead, time per gigabyte and scaling exponent, to check for linear scaling."""
    runs = _read_distinct_runs(spark, data_dir, "sweep_id", "multiplier", "fit_seconds")
    return fit_scaling_models(runs, ["sweep_id"]).drop("largest_gb")


def fit_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 fit times for each cluster configuration and data size."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "fit_seconds", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        _read_distinct_runs(spark, data_dir, "launch_id", "multiplier", "fit_seconds")
        .filter(_has_valid_fit_time())
        .groupBy("launch_id", "multiplier")
        .agg(
            count("*").alias("n_runs"),
            *(
                quantiles[i].alias(f"p{pct}_seconds")
                for i, pct in enumerate(percentiles)
            ),
        )
    )


def speedup_by_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speedup and parallel efficiency from exact median fit times, relative to the lowest core count."""
    runs = _read_distinct_runs(
        spark, data_dir, "launch_id", "multiplier", "fit_seconds"
    ).filter(_has_valid_fit_time())
    launches = (
        _read_launches(spark, data_dir)
        .filter(col("cores") > 0)
        .select("launch_id", "cores")
    )
    medians = _median_fit_times(
        lookup_join(runs, launches, ["launch_id"]), ["multiplier", "cores"]
    )
    cores_window = Window.partitionBy("multiplier").orderBy(
        "cores"
    )  # One row per core count in each partition
    speedup = first("median_seconds").over(cores_window) / col("median_seconds")
    efficiency = speedup * first("cores").over(cores_window) / col("cores")
    return medians.withColumns({"speedup": speedup, "efficiency": efficiency})


def launch_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster configuration's partition count, and the rows per partition in its largest logged run."""
    run_stats = (
        _read_distinct_runs(spark, data_dir, "launch_id", "n_rows")
        .groupBy("launch_id")
        .agg(count("*").alias("n_runs"), F.max("n_rows").alias("max_rows"))
    )
    n_partitions = col("target_partitions")
    return (
        _read_launches(spark, data_dir)
        .join(run_stats, "launch_id", "left")
        .fillna({"n_runs": 0})
        .withColumn(
            "rows_per_partition", col("max_rows") / when(n_partitions > 0, n_partitions)
        )
    )


def unfinished_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sweep's multipliers that have no valid fit time, so that a restart can skip completed runs."""

    def attempt_counts(multiplier: int) -> Column:
        matches_multiplier = col("multiplier") == multiplier
        return struct(
            lit(multiplier).alias("multiplier"),
            count_if(matches_multiplier).alias("n_attempts"),
            count_if(matches_multiplier & col("timed")).alias("n_timed"),
        )

    return (
        _read_distinct_runs(spark, data_dir, "sweep_id", "multiplier", "fit_seconds")
        .withColumn("timed", _has_valid_fit_time())
        .groupBy("sweep_id")
        .agg(array(*map(attempt_counts, FULL_SWEEP)).alias("sizes"))
        .select("sweep_id", inline("sizes"))
        .filter(col("n_timed") == 0)
        .drop("n_timed")
    )


def slow_fit_runs(
    spark: SparkSession, data_dir: str, slowdown: float = 2.0
) -> DataFrame:
    """List the slow outlier runs that distort scaling curves.

    A run is an outlier if its fit time exceeds ``slowdown`` times the median for its cluster configuration and size.
    """
    keys = ["launch_id", "multiplier"]
    runs = _read_distinct_runs(
        spark, data_dir, "sweep_id", *keys, "fit_seconds"
    ).filter(_has_valid_fit_time() & isnotnull("launch_id"))
    medians = checkpoint(_median_fit_times(runs, keys).drop("n_runs"))
    slowdowns = lookup_join(runs, medians, keys).withColumn(
        "slowdown", col("fit_seconds") / col("median_seconds")
    )
    return slowdowns.filter(col("slowdown") > slowdown)


def forecast_fit_seconds(
    spark: SparkSession, data_dir: str, target_gb: float = 100.0
) -> DataFrame:
    """Forecast each cluster configuration's fit time at ``target_gb``, using linear regression on median fit times.

    Medians make the regression robust to cold starts and stragglers. ``largest_gb`` is the largest measured size,
    which shows how far the forecast extrapolates.
    """
    keys = ["launch_id", "multiplier"]
    is_valid = _has_valid_fit_time() & isnotnull("launch_id") & (col("multiplier") > 0)
    medians = _median_fit_times(
        _read_distinct_runs(spark, data_dir, *keys, "fit_seconds").filter(is_valid),
        keys,
    )
    return fit_scaling_models(
        medians.withColumnRenamed("median_seconds", "fit_seconds"), ["launch_id"]
    ).select(
        "launch_id",
        col("n_runs").alias("n_sizes"),
        "largest_gb",
        "overhead_seconds",
        "seconds_per_gb",
        (col("overhead_seconds") + col("seconds_per_gb") * target_gb).alias(
            "forecast_seconds"
        ),
    )
