"""Run a job from the command line. The cluster and its resources are chosen as usual, through spark-submit."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coppice.operators.training import UntrainableError
from coppice.plans import (
    features,
    ingest,
    predictions,
    preparation,
    quality,
    run_log,
    sizing,
    timing,
    trees,
    upkeep,
)
from coppice.specs import Parallelism
from coppice.streaming import connections, landing, refitting, sweeps, viewing
from coppice.streaming.runner import Pace

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    timing.classify_subscription_plans,
    timing.connection_scaling_sweep,
    ingest.read_viewing_csv,
    ingest.read_connection_csv,
    ingest.audit_viewing_csv,
    ingest.audit_connection_csv,
    landing.load_connection_files,
    timing.viewing_scaling_sweep,
    timing.partition_count_sweep,
    timing.compare_tree_limits,
    preparation.clean_viewing_history,
    preparation.clean_connection_records,
    preparation.cast_viewing_feed,
    preparation.union_viewing_sources,
    preparation.viewing_growth_by_plan,
    preparation.strict_assembly_rejects,
    quality.audit_csv_files,
    quality.missing_value_report,
    quality.top_unparsable_texts,
    quality.active_flag_spellings,
    quality.zero_fill_effect,
    quality.check_fit_readiness,
    quality.estimate_column_cardinality,
    quality.connection_bin_thresholds,
    quality.viewing_feature_drift,
    upkeep.merge_viewing_feed,
    upkeep.refresh_connection_vocabulary,
    sizing.replicate_viewing_history,
    sizing.replicate_connection_records,
    sizing.connection_base_rows,
    sizing.base_rows_coverage,
    sizing.rebalance_viewing_history,
    features.viewing_category_vocabulary,
    features.connection_label_classes,
    features.encode_viewing_feed,
    features.unseen_connection_values,
    features.assemble_viewing_features,
    features.assemble_viewing_lenient,
    features.assemble_connection_features,
    trees.fit_plan_tree,
    trees.fit_connection_tree,
    trees.retrain_plan_tree,
    trees.backtest_plan_retraining,
    trees.audit_unseen_routing,
    trees.grow_exact_plan_tree,
    trees.compare_exact_plan_tree,
    trees.best_connection_splits,
    trees.plan_counts_by_category,
    trees.connection_feature_importance,
    predictions.score_viewing_feed,
    predictions.score_connection_feed,
    predictions.plan_confusion_matrix,
    predictions.connection_class_accuracy,
    predictions.plan_accuracy_by_segment,
    predictions.plan_rule_drift,
    predictions.predict_viewer_plans,
    predictions.accuracy_floor_and_ceiling,
    predictions.category_baseline_accuracy,
    run_log.run_throughput,
    run_log.normalize_runs_to_first,
    run_log.sweep_scaling_fit,
    run_log.fit_time_percentiles,
    run_log.speedup_by_cores,
    run_log.launch_partition_load,
    run_log.unfinished_sweeps,
    run_log.slow_fit_runs,
    run_log.forecast_fit_seconds,
    viewing.stream_clean_viewing_feed,
    viewing.stream_daily_plan_accuracy,
    connections.stream_connection_vocabulary,
    connections.stream_score_connections,
    connections.stream_connection_feed_health,
    sweeps.stream_sweep_progress,
    refitting.stream_refit_connection_tree,
)

# Job parameters exposed as CLI options. Each job exposes the ones in its signature, with its own defaults.
_OPTIONS = {
    "output": {
        "help": "folder for the job's tables, models and progress (default: a fresh one)"
    },
    "model": {"help": "folder of a saved model to score with, instead of training one"},
    "copies": {"type": int, "help": "copies of each row"},
    "multipliers": {
        "type": int,
        "nargs": "+",
        "help": "numbers of copies to train on, in order",
    },
    "base_rows": {"type": int, "help": "rows in the base of a scaling run"},
    "depths": {"type": int, "nargs": "+", "help": "tree depths to try"},
    "bins": {"type": int, "nargs": "+", "help": "bin counts to try"},
    "slowdown": {
        "type": float,
        "help": "how many times the median a run must take to count as slow",
    },
    "target_gb": {"type": float, "help": "nominal data size to forecast for"},
    "file_id_pattern": {
        "help": "regular expression whose first group finds a file's id in its path"
    },
    "tasks_per_core": {"type": int, "help": "partitions per core"},
    "min_partitions": {"type": int, "help": "least number of partitions"},
    "cores": {
        "type": int,
        "help": "cores to size the partitions for, instead of the cluster's",
    },
    "files_per_batch": {"type": int, "help": "most files in one batch of a stream"},
    "interval": {
        "help": "keep running and look for new files this often, for example '1 minute'"
    },
    "state_partitions": {
        "type": int,
        "help": "partitions of a new stream's state (default: the shuffle partitions)",
    },
    "refit_seconds": {"type": float, "help": "least time between two refits"},
}

# Parameters whose fields are exposed as individual CLI options.
_GROUPS = {"parallelism": Parallelism, "pace": Pace}

_INPUTS = {
    "folder": "folder of CSV files",
    "data_dir": "folder that holds the input tables as <table>.parquet",
}


def build_parser(jobs: Sequence[Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="coppice", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _, input_parameter, *parameters = inspect.signature(job).parameters.values()
        subparser.add_argument("input", help=_INPUTS[input_parameter.name])
        for parameter in parameters:
            defaults = (
                vars(parameter.default)
                if parameter.name in _GROUPS
                else {parameter.name: parameter.default}
            )
            for name in filter(_OPTIONS.__contains__, defaults):
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=defaults[name],
                    **_OPTIONS[name],
                )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=100,
            help="rows of the result to print",
        )
    return parser


def parse_arguments(
    argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS
) -> argparse.Namespace:
    """Parse and validate CLI arguments. ``settings`` holds the keyword arguments for the selected ``job``."""
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    values = vars(args)
    args.settings = {}
    for name, parameter in inspect.signature(args.job).parameters.items():
        if name in _OPTIONS:
            args.settings[name] = values[name]
        elif name in _GROUPS:
            try:
                args.settings[name] = _GROUPS[name](
                    **{field: values[field] for field in vars(parameter.default)}
                )
            except ValueError as error:
                parser.error(str(error))
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, optionally save its result as Parquet, and print it."""
    result_df = args.job(spark, args.input, **args.settings)
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(args.save)
    result_df.show(args.show, truncate=60)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> None:
    """Run the job named on the command line in its own Spark session."""
    args = parse_arguments(argv, jobs)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("coppice").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"coppice {args.job.__name__}").config(
        "spark.scheduler.mode", "FAIR"
    )
    with builder.getOrCreate() as spark:
        # Jobs are safe to interrupt at any point, so Ctrl-C can terminate the process directly.
        signal.signal(signal.SIGINT, signal.SIG_DFL)
        try:
            run(spark, args)
        except UntrainableError as error:
            raise SystemExit(str(error)) from error
