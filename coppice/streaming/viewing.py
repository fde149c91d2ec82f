"""Streaming jobs over the viewing feed. Delivery ids are unique, so no deduplication state is needed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, to_date

from coppice.datasets import VIEWING, VIEWING_FEED_SCHEMA
from coppice.operators.cleaning import clean
from coppice.operators.scoring import actual_class, is_correct
from coppice.plans.trees import train_plan_tree
from coppice.sources.models import ModelStore
from coppice.streaming.runner import Pace, upsert_aggregates, read_feed, run_query
from coppice.workspace import resolve_output_folder


def stream_clean_viewing_feed(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Clean viewing deliveries as they arrive, and append each exactly once to the Parquet folder ``output/clean``."""
    output_dir = resolve_output_folder(spark, output)
    feed = read_feed(spark, data_dir, "viewing_feed", VIEWING_FEED_SCHEMA, pace)
    cleaned_df = clean(feed, VIEWING, keep=["delivery_id", "session_id"])
    # Spark's file sink records each committed batch's files in its metadata log, and readers see only those files.
    run_query(
        cleaned_df.writeStream.format("parquet").option("path", f"{output_dir}/clean"),
        output_dir,
        pace,
    )
    return spark.read.schema(cleaned_df.schema).parquet(f"{output_dir}/clean")


def stream_daily_plan_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Track a saved plan model's accuracy per viewing day in ``output/daily``, to detect when it needs retraining.

    The first run trains the model on historical data. Restarts load it from ``output/model``.
    """
    output_dir = resolve_output_folder(spark, output)
    tree = ModelStore(spark, f"{output_dir}/model").first_or_train(
        lambda: train_plan_tree(spark, data_dir)
    )
    feed = read_feed(spark, data_dir, "viewing_feed", VIEWING_FEED_SCHEMA, pace)
    daily_accuracy = (
        clean(feed, VIEWING, keep=["watched_at"])
        .groupBy(to_date("watched_at").alias("watched_day"))
        .agg(
            count("*").alias("n_rows"),
            count_if(
                col(VIEWING.label).isNotNull() & actual_class(tree).isNull()
            ).alias("n_new_plan"),
            count_if(is_correct(tree)).alias("n_correct"),
        )
        .withColumn("accuracy", col("n_correct") / col("n_rows"))
    )
    return upsert_aggregates(
        spark, daily_accuracy, ["watched_day"], output_dir, "daily", pace
    )
