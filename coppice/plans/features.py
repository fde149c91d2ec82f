"""Jobs that build vocabularies and encode rows as indices and feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, size

from coppice.datasets import CONNECTIONS, VIEWING
from coppice.operators.assembly import assemble_lenient, assemble_strict
from coppice.operators.cleaning import (
    clean,
    fill_categories,
    flags_to_indicators,
    parse_columns,
)
from coppice.operators.vocabulary import (
    VALUE_KEY,
    Encoder,
    count_values,
    index_values,
    label_classes,
    unseen_values,
)
from coppice.sources.stored_table import VersionedTable
from coppice.sources.tables import read_table
from coppice.workspace import resolve_output_folder


def viewing_category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of the five categorical viewing columns by descending frequency."""
    history_df = fill_categories(
        read_table(spark, data_dir, "viewing_history"), VIEWING.categories
    )
    return index_values(count_values(history_df, VIEWING.categories)).select(
        *VALUE_KEY, "idx", "n_rows"
    )


def connection_label_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the connection labels and report the class distribution, including the extra class for null labels."""
    return label_classes(
        read_table(spark, data_dir, "connection_records"), CONNECTIONS.label
    )


def encode_viewing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new sessions with vocabularies fitted on the viewing history. Unseen values get the spare index."""
    history_df = fill_categories(
        read_table(spark, data_dir, "viewing_history"), VIEWING.categories
    )
    feed_df = fill_categories(
        read_table(spark, data_dir, "viewing_feed"), VIEWING.categories
    )
    encoded_df = Encoder.learn(history_df, VIEWING.indexed).encode(feed_df)
    return encoded_df.select(
        "delivery_id", *(f"{name}_idx" for name in VIEWING.indexed)
    )


def unseen_connection_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's category values and labels that are absent from the training records and get the spare index."""
    records_df = fill_categories(
        read_table(spark, data_dir, "connection_records"), CONNECTIONS.categories
    )
    feed_df = fill_categories(
        read_table(spark, data_dir, "connection_feed"), CONNECTIONS.categories
    )
    unseen_df = unseen_values(records_df, feed_df, CONNECTIONS.indexed, "message_id")
    return unseen_df.withColumnsRenamed(
        {"n_ids": "n_messages", "first_id": "first_message_id"}
    )


def assemble_viewing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build label indices and 10-element feature vectors from the viewing history to train the plan classifier."""
    history_df = clean(
        read_table(spark, data_dir, "viewing_history"), VIEWING, keep=["session_id"]
    )
    encoded_df = Encoder.learn(history_df, VIEWING.indexed).encode(history_df)
    label_idx = col(f"{VIEWING.label}_idx").alias("label_idx")
    return encoded_df.select(
        "session_id", label_idx, assemble_strict(VIEWING).alias("features")
    )


def assemble_viewing_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble feature vectors for new sessions without imputation, so missing numeric values appear as NaN."""
    encoder = Encoder.learn(
        read_table(spark, data_dir, "viewing_history"), VIEWING.categories
    )
    feed_df = flags_to_indicators(
        parse_columns(read_table(spark, data_dir, "viewing_feed"), VIEWING), VIEWING
    )
    vectors_df = encoder.encode(feed_df).select(
        "delivery_id", assemble_lenient(VIEWING).alias("features")
    )
    return vectors_df.withColumn("n_missing", size(F.filter("features", isnan)))


def assemble_connection_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 41-feature connection training table for reuse across fits, failing on any missing feature value.

    Each version of ``output/features`` is encoded with the matching version of ``output/vocabulary``.
    """
    folder = resolve_output_folder(spark, output)
    vocabulary = VersionedTable(spark, f"{folder}/vocabulary")
    features = VersionedTable(spark, f"{folder}/features")
    records_df = clean(
        read_table(spark, data_dir, "connection_records"),
        CONNECTIONS,
        keep=["record_id"],
    )

    version = vocabulary.next_version()
    vocabulary.replace(
        index_values(count_values(records_df, CONNECTIONS.indexed)), version
    )
    train_df = Encoder(vocabulary.read(), CONNECTIONS.indexed).encode(records_df)
    features.replace(
        train_df.select(
            "record_id", "label_idx", assemble_strict(CONNECTIONS).alias("features")
        ),
        version,
    )
    return features.read()
