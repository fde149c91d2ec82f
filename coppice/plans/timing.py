"""Jobs that benchmark model training on a cluster."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coppice.datasets import (
    ATTACK_TREE_SETTINGS,
    CONNECTION_CSV,
    CONNECTIONS,
    PLAN_TREE_SETTINGS,
    SWEEP_BASE_ROWS,
    VIEWING,
    VIEWING_REPLICATION_FACTOR,
    VIEWING_CSV,
)
from coppice.operators.cleaning import clean
from coppice.operators.evaluation import accuracy, compare_trees
from coppice.operators.scaling import (
    FULL_SWEEP,
    RUN_SCHEMA,
    sweep_report,
    benchmark_fits,
)
from coppice.operators.shaping import report_table
from coppice.operators.training import FitResult, fit_tree, cached_training_rows
from coppice.operators.volume import take_arbitrary_rows, rebalance, replicate_balanced
from coppice.plans.ingest import read_csv_with_audit
from coppice.sources.stored_table import VersionedTable, overwrite_table
from coppice.sources.tables import read_table
from coppice.specs import Parallelism
from coppice.workspace import cached, resolve_output_folder

PARTITION_SETTINGS = (
    Parallelism(tasks_per_core=2),
    Parallelism(tasks_per_core=1),
    Parallelism(tasks_per_core=1, min_partitions=80),
)


def classify_subscription_plans(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    parallelism: Parallelism = Parallelism(),
    copies: int = VIEWING_REPLICATION_FACTOR,
) -> DataFrame:
    """Train the plan tree on replicated viewing exports (32x by default), and report fit time and training accuracy.

    The data is replicated and cached before the timer starts, and scored after it stops, so ``fit_seconds`` covers
    only indexing and fitting.
    """
    exports = read_csv_with_audit(spark, folder, VIEWING_CSV, output)
    replicated = replicate_balanced(
        clean(exports.rows, VIEWING), exports.n_rows, copies, parallelism
    )
    with cached(replicated, compressed=True) as train_df:
        n_train_rows = train_df.count()
        fit = fit_tree(train_df, VIEWING, PLAN_TREE_SETTINGS)
        train_accuracy = train_df.agg(accuracy(fit.tree)).first()[0]
    return report_table(
        spark,
        [
            (
                exports.n_rows,
                n_train_rows,
                n_train_rows / exports.n_rows,
                fit.seconds,
                train_accuracy,
            )
        ],
        "base_rows long, train_rows long, growth_factor double, fit_seconds double, train_accuracy double",
    )


def connection_scaling_sweep(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    parallelism: Parallelism = Parallelism(),
    multipliers: Sequence[int] = FULL_SWEEP,
    base_rows: int = SWEEP_BASE_ROWS,
) -> DataFrame:
    """Measure how fit time scales on a folder of captures, using 1 to 256 copies of 50,000 connections by default.

    The report includes the data size and fit time scaling curves, and is written to ``output/report``.
    """
    output = resolve_output_folder(spark, output)
    captures = read_csv_with_audit(spark, folder, CONNECTION_CSV, output)
    base_df = clean(
        take_arbitrary_rows(captures.rows, captures.n_rows, base_rows), CONNECTIONS
    )
    runs = benchmark_fits(
        base_df, multipliers, CONNECTIONS, ATTACK_TREE_SETTINGS, parallelism
    )
    report = sweep_report(report_table(spark, runs, RUN_SCHEMA), multipliers).select(
        "run",
        "multiplier",
        lit(captures.n_rows).cast("long").alias("source_rows"),
        "n_rows",
        "size_gb",
        "fit_seconds",
        "gb_per_second",
        "size_factor",
        "time_factor",
    )
    return overwrite_table(report, f"{output}/report")


def viewing_scaling_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parallelism: Parallelism = Parallelism(),
    multipliers: Sequence[int] = (1, 2, 4, 8, 16, 32),
) -> DataFrame:
    """Train on 1 to 32 copies of the full viewing history, to confirm that replication adds load but not accuracy.

    Each run is appended to ``output/runs`` as it finishes, so an interrupted sweep resumes with the pending multipliers.
    """
    run_log = VersionedTable(spark, f"{resolve_output_folder(spark, output)}/runs")
    completed = (
        {run.multiplier for run in run_log.read().select("multiplier").collect()}
        if run_log.versions()
        else set()
    )
    pending = [multiplier for multiplier in multipliers if multiplier not in completed]
    if pending:
        history = clean(read_table(spark, data_dir, "viewing_history"), VIEWING)
        for run in benchmark_fits(
            history, pending, VIEWING, PLAN_TREE_SETTINGS, parallelism
        ):
            run_log.add(report_table(spark, [run], RUN_SCHEMA))
    return sweep_report(run_log.read(), multipliers).select(
        "multiplier",
        "n_rows",
        "n_classes",
        "fit_seconds",
        "rows_per_second",
        "time_factor",
        "train_accuracy",
    )


def partition_count_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Sequence[Parallelism] = PARTITION_SETTINGS,
) -> DataFrame:
    """Compare the attack tree's fit time and accuracy under several partition settings.

    Split thresholds come from per-partition samples, so the tree can vary with partitioning even with a fixed seed.
    ``n_changed`` counts the rows predicted differently than under the first setting.
    """
    cores = Parallelism().available_cores(spark)
    settings = [replace(setting, cores=cores) for setting in settings]

    def repartition_and_fit(df: DataFrame, setting: Parallelism) -> FitResult:
        with cached(rebalance(df, setting)) as rebalanced:
            rebalanced.count()
            return fit_tree(rebalanced, CONNECTIONS, ATTACK_TREE_SETTINGS)

    with cached_training_rows(
        read_table(spark, data_dir, "connection_records"), CONNECTIONS
    ) as train_df:
        fits = [repartition_and_fit(train_df, setting) for setting in settings]
        train_metrics = compare_trees(train_df, [fit.tree for fit in fits])
    records = [
        (
            setting.tasks_per_core,
            setting.min_partitions,
            cores,
            setting.partitions(spark),
            metrics.n_rows,
            fit.seconds,
            metrics.accuracy,
            metrics.n_changed,
        )
        for setting, fit, metrics in zip(settings, fits, train_metrics)
    ]
    schema = (
        "tasks_per_core int, min_partitions int, cores int, n_partitions int, n_rows long, fit_seconds double, "
        "train_accuracy double, n_changed long"
    )
    return report_table(spark, records, schema)


def compare_tree_limits(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = (1, 3, 5, 8),
    bins: Sequence[int] = (32, 64),
) -> DataFrame:
    """Grid search the plan tree's depth and bin count, reporting fit time and accuracy on the history and the feed."""
    param_grid = [
        replace(PLAN_TREE_SETTINGS, max_depth=depth, max_bins=n_bins)
        for depth in depths
        for n_bins in bins
    ]
    with cached_training_rows(
        read_table(spark, data_dir, "viewing_history"), VIEWING
    ) as train_df:
        train_df.count()
        fits = [fit_tree(train_df, VIEWING, settings) for settings in param_grid]
    feed = clean(read_table(spark, data_dir, "viewing_feed"), VIEWING)
    records = [
        (
            params.max_depth,
            params.max_bins,
            fit.tree.train_rows,
            feed_metrics.n_rows,
            len(fit.tree.nodes),
            fit.seconds,
            fit.tree.train_accuracy,
            feed_metrics.accuracy,
        )
        for params, fit, feed_metrics in zip(
            param_grid, fits, compare_trees(feed, [fit.tree for fit in fits])
        )
    ]
    schema = (
        "max_depth int, max_bins int, train_rows long, feed_rows long, n_nodes int, fit_seconds double, "
        "train_accuracy double, feed_accuracy double"
    )
    return report_table(spark, records, schema)
