"""Streaming job that tracks sweep progress from the log of timed fit runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, zeroifnull

from coppice.datasets import FIT_RUNS_SCHEMA
from coppice.functions.measures import valid_seconds
from coppice.streaming.runner import Pace, deduplicate, upsert_aggregates, read_feed
from coppice.workspace import resolve_output_folder


def stream_sweep_progress(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert one status row per sweep into ``output/sweeps``, handling late and out-of-order runs.

    A sweep's aggregation state holds only its totals and its earliest and latest run, so its size is constant.
    """
    run_log = read_feed(spark, data_dir, "fit_runs", FIT_RUNS_SCHEMA, pace)
    seconds = valid_seconds(col("fit_seconds")).alias("seconds")
    runs = deduplicate(
        run_log.select("run_id", "sweep_id", "started_at", "multiplier", seconds),
        "run_id",
    )
    run_struct = struct("started_at", "run_id", "multiplier", "seconds")
    first_run = F.min(run_struct)
    last_run = F.max(run_struct)
    status_df = runs.groupBy("sweep_id").agg(
        count("*").alias("n_runs"),
        count("seconds").alias("n_timed"),
        zeroifnull(F.sum("seconds")).alias("total_seconds"),
        last_run.multiplier.alias("last_multiplier"),
        (last_run.seconds / first_run.seconds).alias("time_factor"),
    )
    return upsert_aggregates(
        spark,
        status_df,
        ["sweep_id"],
        resolve_output_folder(spark, output),
        "sweeps",
        pace,
    )
