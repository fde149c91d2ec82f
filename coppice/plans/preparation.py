"""Jobs that cast, impute and union the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from coppice.datasets import CONNECTIONS, VIEWING
from coppice.operators.cleaning import clean, find_invalid_numbers, parse_columns
from coppice.operators.shaping import union_sources
from coppice.operators.volume import row_count_growth
from coppice.sources.stored_table import overwrite_table
from coppice.sources.tables import read_table
from coppice.workspace import resolve_output_folder


def clean_viewing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw viewing history and impute missing values to produce the training table."""
    return clean(
        read_table(spark, data_dir, "viewing_history"), VIEWING, keep=["session_id"]
    )


def clean_connection_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw connections into 37 numeric and four categorical features plus a label, imputing missing features."""
    return clean(
        read_table(spark, data_dir, "connection_records"),
        CONNECTIONS,
        keep=["record_id"],
    )


def cast_viewing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed's numeric and boolean columns, leaving unparsable values as null."""
    feed = read_table(spark, data_dir, "viewing_feed")
    return parse_columns(feed, VIEWING).select(
        "delivery_id", *VIEWING.numbers, *VIEWING.flags
    )


def union_viewing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history and the feed by column name, without deduplicating."""
    columns = ("session_id", "viewer_id", *VIEWING.columns)
    table_names = ("viewing_history", "viewing_feed")
    return union_sources(
        {
            name: read_table(spark, data_dir, name).select(*columns)
            for name in table_names
        }
    )


def viewing_growth_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the training table grows, overall and per plan, if the feed is appended to the history."""
    history = read_table(spark, data_dir, "viewing_history")
    feed = read_table(spark, data_dir, "viewing_feed")
    return row_count_growth(history, feed, by=VIEWING.label)


def strict_assembly_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine feed messages with missing or infinite numeric values, instead of silently imputing them.

    Messages are deduplicated and written to ``output/quarantine`` with all raw values and the invalid column names.
    """
    rejects = find_invalid_numbers(
        read_table(spark, data_dir, "connection_feed"), CONNECTIONS.numbers
    )
    quarantine = overwrite_table(
        rejects.distinct(), f"{resolve_output_folder(spark, output)}/quarantine"
    )
    return quarantine.select("message_id", "n_missing", "n_infinite", "bad_columns")
