"""Training benchmarks at increasing data replication factors, and scalability analysis of the timings.

A runs DataFrame has one row per training attempt, with its ``multiplier`` and ``fit_seconds``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    first,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    struct,
    try_divide,
    when,
)

from coppice.functions.measures import nominal_gb, per_second, valid_seconds
from coppice.operators.ordering import number_rows
from coppice.operators.training import fit_tree
from coppice.operators.volume import distribute_batches, expand_batches, lots_per_row
from coppice.specs import FeatureSpec, Parallelism, TreeSettings
from coppice.workspace import cached

# Replication factors for a full benchmark sweep.
FULL_SWEEP = (1, 2, 4, 8, 16, 32, 64, 128, 256)

RUN_SCHEMA = "multiplier int, n_rows long, n_classes int, fit_seconds double, train_accuracy double"


class Run(NamedTuple):
    """The result of one benchmark run, with fields in ``RUN_SCHEMA`` order."""

    multiplier: int
    n_rows: int
    n_classes: int
    fit_seconds: float
    train_accuracy: float


def benchmark_fits(
    base: DataFrame,
    multipliers: Sequence[int],
    spec: FeatureSpec,
    settings: TreeSettings,
    parallelism: Parallelism = Parallelism(),
) -> Iterator[Run]:
    """For each multiplier in turn, replicate the cleaned ``base`` evenly across partitions and time a new tree fit.

    Every replica is indexed, assembled and trained on as a separate row. Batches are distributed and cached before
    timing starts, so the timed plan is the same on every cluster: read the cache, replicate within partitions, fit.
    Regenerating the replicas on each pass is cheaper than reading them back.
    """
    if len(set(multipliers)) < len(multipliers):
        raise ValueError(f"a sweep runs each multiplier once: {list(multipliers)}")
    parallelism = replace(
        parallelism, cores=parallelism.available_cores(base.sparkSession)
    )
    get_batch_count = partial(
        lots_per_row,
        base.count(),
        n_partitions=parallelism.partitions(base.sparkSession),
    )
    for batches_per_row, multiplier_group in groupby(multipliers, get_batch_count):
        with cached(
            distribute_batches(base, batches_per_row, parallelism)
        ) as batches_df:
            batches_df.count()
            for multiplier in multiplier_group:
                fit = fit_tree(
                    expand_batches(batches_df, batches_per_row, multiplier),
                    spec,
                    settings,
                )
                yield Run(
                    multiplier,
                    fit.tree.train_rows,
                    len(fit.tree.classes),
                    fit.seconds,
                    fit.tree.train_accuracy,
                )


def sweep_report(runs_df: DataFrame, multipliers: Sequence[int]) -> DataFrame:
    """Return the runs of one sweep over ``multipliers``, numbered in that order, with throughput and scaling factors."""
    run_number = array_position(lit(list(multipliers)), col("multiplier")).cast("int")
    baseline = first(_size_and_time()).over(
        Window.orderBy("run")
    )  # Unpartitioned, but only one row per multiplier
    return with_throughput(
        _with_factors(
            runs_df.withColumn("run", run_number).filter(run_number > 0), baseline
        )
    )


def with_throughput(runs_df: DataFrame) -> DataFrame:
    """Add the nominal ``size_gb``, plus ``gb_per_second`` and ``rows_per_second`` where the duration is valid."""
    size_gb = nominal_gb(col("multiplier"))
    seconds = col("fit_seconds")
    return runs_df.withColumns(
        {
            "size_gb": size_gb,
            "gb_per_second": per_second(size_gb, seconds),
            "rows_per_second": per_second(col("n_rows"), seconds),
        }
    )


def with_scaling_factors(
    runs_df: DataFrame, series_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``size_factor`` and ``time_factor`` for a scaling chart, relative to the first run of each series.

    ``run`` numbers the runs of a series from 1. The first run is the baseline even if it is not the smallest, and a
    factor is null if either the run's value or the baseline's is invalid.
    """
    metrics_df = runs_df.withColumn(
        "_run", struct(*order_by, _size_and_time().alias("figures"))
    )
    numbered_df = number_rows(
        metrics_df,
        series_keys,
        order_by,
        "run",
        start=1,
        minima=["_run"],
        many_groups=True,
    )
    return _with_factors(numbered_df, col("_run_min.figures")).drop("_run", "_run_min")


def _size_and_time() -> Column:
    size_gb = nominal_gb(col("multiplier"))
    seconds = valid_seconds(col("fit_seconds"))
    return struct(size_gb.alias("size"), seconds.alias("seconds"))


def _with_factors(runs_df: DataFrame, baseline: Column) -> DataFrame:
    current = _size_and_time()
    return runs_df.withColumns(
        {
            "size_gb": current["size"],
            "size_factor": try_divide(current["size"], baseline["size"]),
            "time_factor": current["seconds"] / baseline["seconds"],
        }
    )


def fit_scaling_models(runs_df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Fit linear and log-log least-squares models to the valid runs of each series, with sizes up to ``largest_gb``.

    Regressing time on size gives ``overhead_seconds`` and ``seconds_per_gb``. The log-log slope is the ``exponent``,
    which is 1 for proportional scaling. All three are null unless the series has at least two distinct sizes.
    """
    is_valid = (col("multiplier") > 0) & valid_seconds(col("fit_seconds")).isNotNull()
    points_df = runs_df.select(
        *series_keys,
        when(is_valid, nominal_gb(col("multiplier"))).alias("size"),
        "fit_seconds",
    )
    has_slope = F.min("size") < F.max("size")
    return points_df.groupBy(*series_keys).agg(
        count("size").alias("n_runs"),
        F.max("size").alias("largest_gb"),
        when(has_slope, regr_intercept("fit_seconds", "size")).alias(
            "overhead_seconds"
        ),
        when(has_slope, regr_slope("fit_seconds", "size")).alias("seconds_per_gb"),
        when(has_slope, regr_slope(ln("fit_seconds"), ln("size"))).alias("exponent"),
    )
