"""Data quality jobs that profile and validate the raw data before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from coppice.datasets import (
    ATTACK_TREE_SETTINGS,
    CONNECTION_CSV,
    CONNECTIONS,
    PLAN_TREE_SETTINGS,
    VIEWING,
    VIEWING_CSV,
)
from coppice.operators import profiling
from coppice.operators.cleaning import clean
from coppice.operators.drift import feature_drift
from coppice.operators.shaping import union_sources
from coppice.sources.csv_files import audit_lines
from coppice.sources.tables import read_table

_TRAINING_TABLES = {"viewing_history": VIEWING, "connection_records": CONNECTIONS}


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which archived CSV files would be rejected, and how many lines would be skipped, padded or truncated."""
    layouts = {"viewing_lines": VIEWING_CSV, "connection_lines": CONNECTION_CSV}
    return union_sources(
        {
            name: audit_lines(
                read_table(spark, data_dir, name),
                layout,
                file="file_id",
                position="line_no",
            )
            for name, layout in layouts.items()
        }
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the values that cleaning will impute (by cause) and those already equal to the fill value."""
    return union_sources(
        {
            name: profiling.profile_missing_values(
                read_table(spark, data_dir, name), spec
            )
            for name, spec in _TRAINING_TABLES.items()
        }
    )


def top_unparsable_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent unparsable values per numeric column, so that upstream exporters can be fixed.

    Cleaning silently replaces these values with zero.
    """
    return union_sources(
        {
            name: profiling.top_unparsable_values(
                read_table(spark, data_dir, name), spec.numbers
            )
            for name, spec in _TRAINING_TABLES.items()
        }
    )


def active_flag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw ``is_active`` value is parsed, exposing those that silently default to false."""
    return profiling.profile_flag_values(
        read_table(spark, data_dir, "viewing_history"), "is_active"
    )


def zero_fill_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how zero imputation shifts each numeric column's mean and median within each plan."""
    return profiling.imputation_effect(
        read_table(spark, data_dir, "viewing_history"), VIEWING
    )


def check_fit_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the features that would make training fail: infinite values, or categorical cardinality above the bin limit."""
    tables = {
        "viewing_history": (VIEWING, PLAN_TREE_SETTINGS),
        "viewing_feed": (VIEWING, PLAN_TREE_SETTINGS),
        "connection_records": (CONNECTIONS, ATTACK_TREE_SETTINGS),
        "connection_feed": (CONNECTIONS, ATTACK_TREE_SETTINGS),
    }
    return union_sources(
        {
            name: profiling.check_training_readiness(
                read_table(spark, data_dir, name), spec, settings.max_bins
            )
            for name, (spec, settings) in tables.items()
        }
    )


def estimate_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column, to help choose categorical features and the bin count."""
    return union_sources(
        {
            name: profiling.column_cardinality(read_table(spark, data_dir, name))
            for name in _TRAINING_TABLES
        }
    )


def connection_bin_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the thresholds that discretize each numeric connection feature into the attack tree's 64 bins."""
    records = read_table(spark, data_dir, "connection_records")
    return profiling.bin_thresholds(
        records, CONNECTIONS.numbers, ATTACK_TREE_SETTINGS.max_bins
    )


def viewing_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift between the feed and the history, to detect a stale model without labels."""
    feed = read_table(spark, data_dir, "viewing_feed").withColumn(
        "received_day", to_date("received_at")
    )
    history = clean(read_table(spark, data_dir, "viewing_history"), VIEWING)
    return feature_drift(
        history, clean(feed, VIEWING, keep=["received_day"]), VIEWING, "received_day"
    )
