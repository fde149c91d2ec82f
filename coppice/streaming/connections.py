"""Streaming jobs over the connection feed.

Sensors may redeliver a message arbitrarily late. Each job projects the few columns it needs before deduplicating, so
that only narrow rows are shuffled and the deduplication state holds only ids.
"""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, hour, isnull, to_date

from coppice.datasets import BENIGN, CONNECTION_FEED_SCHEMA, CONNECTIONS
from coppice.functions.parsing import to_double_array, has_missing, has_infinity
from coppice.operators.cleaning import clean, fill_categories, parse_columns
from coppice.operators.scoring import actual_class, predicted_class
from coppice.operators.vocabulary import VALUE_KEY, Encoder, count_values, index_values
from coppice.plans.trees import train_attack_tree
from coppice.sources.models import ModelStore
from coppice.sources.stored_table import VersionedTable
from coppice.sources.tables import read_table
from coppice.streaming.runner import Pace, deduplicate, upsert_aggregates, read_feed
from coppice.workspace import resolve_output_folder

# A message is late if it is received more than this long after it was observed.
LATENESS_THRESHOLD = timedelta(hours=1)

_HOUR_KEY = ("observed_day", "observed_hour")


def read_deliveries(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    """Read the connection feed as a stream, including duplicates."""
    return read_feed(spark, data_dir, "connection_feed", CONNECTION_FEED_SCHEMA, pace)


def _observed_hour() -> list[Column]:
    """Return the event day and hour columns. Feed timestamps are naive UTC, so the session time zone has no effect."""
    return [
        to_date("observed_at").alias("observed_day"),
        hour("observed_at").alias("observed_hour"),
    ]


def stream_connection_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert counts of category values and labels into ``output/vocabulary``, and return them with indices.

    A single message can change the index of any value, so the table stores only counts and indices are derived on read.
    """
    deliveries = fill_categories(
        read_deliveries(spark, data_dir, pace), CONNECTIONS.categories
    )
    messages = deduplicate(
        deliveries.select("message_id", *CONNECTIONS.indexed), "message_id"
    )
    counts = count_values(messages, CONNECTIONS.indexed, "n_messages")
    stored_counts = upsert_aggregates(
        spark,
        counts,
        VALUE_KEY,
        resolve_output_folder(spark, output),
        "vocabulary",
        pace,
    )
    return index_values(stored_counts, "n_messages").select(
        *VALUE_KEY, "idx", "n_messages"
    )


def stream_score_connections(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Classify incoming connections and upsert hourly alert counts per sensor into ``output/hourly``.

    The first run trains the model on the capture. Restarts load it from ``output/model``.
    """
    output_dir = resolve_output_folder(spark, output)
    tree = ModelStore(spark, f"{output_dir}/model").first_or_train(
        lambda: train_attack_tree(spark, data_dir)
    )
    class_cols = [
        actual_class(tree).alias("actual"),
        predicted_class(tree).alias("predicted"),
    ]
    predicted = col("predicted")
    key_cols = ("sensor", *_HOUR_KEY)
    raw_df = read_deliveries(spark, data_dir, pace)
    deliveries = clean(
        raw_df, CONNECTIONS, keep=["message_id", "sensor", "observed_at"]
    )
    messages = deduplicate(
        deliveries.select("message_id", "sensor", *_observed_hour(), *class_cols),
        "message_id",
    )
    hourly_counts = messages.groupBy(*key_cols).agg(
        count("*").alias("n_messages"),
        count_if(~predicted.eqNullSafe(BENIGN)).alias("n_alerts"),
        count_if(predicted.eqNullSafe(col("actual"))).alias("n_correct"),
    )
    return upsert_aggregates(spark, hourly_counts, key_cols, output_dir, "hourly", pace)


def stream_connection_feed_health(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert hourly counts of late messages and those with imputed, infinite or unseen values into ``output/hourly``.

    The first run stores the capture's vocabulary in ``output/vocabulary``. Restarts reuse it as the baseline.
    """
    output_dir = resolve_output_folder(spark, output)
    categories = CONNECTIONS.categories
    vocabulary = VersionedTable(spark, f"{output_dir}/vocabulary")
    if not vocabulary.versions():
        records = fill_categories(
            read_table(spark, data_dir, "connection_records"), categories
        )
        vocabulary.replace(count_values(records, categories))
    encoder = Encoder(vocabulary.read(), categories)

    parsed_df = parse_columns(read_deliveries(spark, data_dir, pace), CONNECTIONS)
    flagged_df = parsed_df.withColumn(
        "numbers", to_double_array(CONNECTIONS.numbers)
    ).select(
        "message_id",
        *_observed_hour(),
        *categories,
        (reduce(or_, map(isnull, categories)) | has_missing(col("numbers"))).alias(
            "filled"
        ),
        has_infinity(col("numbers")).alias("infinite"),
        (col("received_at") - col("observed_at") > LATENESS_THRESHOLD).alias("late"),
    )
    flag_cols = ("filled", "infinite", "unseen", "late")
    deliveries = encoder.encode(fill_categories(flagged_df, categories)).withColumn(
        "unseen", encoder.any_unseen()
    )
    messages = deduplicate(
        deliveries.select("message_id", *_HOUR_KEY, *flag_cols), "message_id"
    )
    hourly_counts = messages.groupBy(*_HOUR_KEY).agg(
        count("*").alias("n_messages"),
        *(count_if(flag).alias(f"n_{flag}") for flag in flag_cols),
    )
    return upsert_aggregates(
        spark, hourly_counts, _HOUR_KEY, output_dir, "hourly", pace
    )
