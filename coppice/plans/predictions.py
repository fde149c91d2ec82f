"""Batch scoring and evaluation jobs for the decision tree models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coppice.datasets import CONNECTIONS, VIEWING
from coppice.operators import evaluation
from coppice.operators.baselines import accuracy_bounds, lookup_rule_accuracy
from coppice.operators.cleaning import clean, fill_categories
from coppice.operators.scoring import count_unseen, mark_unseen, predicted_class, score
from coppice.operators.shaping import union_sources
from coppice.plans.trees import train_attack_tree, train_plan_tree
from coppice.sources.models import ModelStore
from coppice.sources.stored_table import overwrite_table
from coppice.sources.tables import read_table
from coppice.workspace import resolve_output_folder


def _read_connection_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the connection feed. Redeliveries are identical, so callers deduplicate after column pruning."""
    return clean(
        read_table(spark, data_dir, "connection_feed"), CONNECTIONS, keep=["message_id"]
    )


def score_viewing_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score new sessions with a saved plan model, and write the predictions with their class probabilities.

    Loads the latest model from the ``model`` folder. If omitted, a model is trained on the viewing history and saved
    to ``output/model``. Predictions overwrite the ``output/predictions`` table.
    """
    output_folder = resolve_output_folder(spark, output)
    model_store = ModelStore(spark, model or f"{output_folder}/model")
    if model is None:
        model_store.publish(train_plan_tree(spark, data_dir))
    feed = clean(
        read_table(spark, data_dir, "viewing_feed"), VIEWING, keep=["delivery_id"]
    )
    predictions = score(feed, model_store.load()).select(
        "delivery_id",
        VIEWING.label,
        col("predicted").alias("predicted_plan"),
        "probability",
    )
    return overwrite_table(predictions, f"{output_folder}/predictions")


def score_connection_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Classify new connections with a saved attack model, and write each message's prediction with its confidence.

    Loads the latest model from the ``model`` folder. If omitted, a model is trained on the connection records and
    saved to ``output/model``. Deduplicated predictions overwrite the ``output/predictions`` table.
    """
    output_folder = resolve_output_folder(spark, output)
    model_store = ModelStore(spark, model or f"{output_folder}/model")
    if model is None:
        model_store.publish(train_attack_tree(spark, data_dir))
    tree = model_store.load()
    predictions = score(
        mark_unseen(_read_connection_deliveries(spark, data_dir), tree), tree
    ).select(
        "message_id",
        CONNECTIONS.label,
        col("predicted").alias("predicted_label"),
        "confidence",
        count_unseen(tree).alias("n_unseen"),
    )
    return overwrite_table(predictions.distinct(), f"{output_folder}/predictions")


def plan_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the plan tree's confusion matrix on its training data, to show which plans it misclassifies."""
    history = clean(read_table(spark, data_dir, "viewing_history"), VIEWING)
    matrix = evaluation.confusion_matrix(history, train_plan_tree(spark, data_dir))
    return matrix.withColumnsRenamed(
        {"actual": "actual_plan", "predicted": "predicted_plan"}
    )


def connection_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision and recall on the feed, since overall accuracy hides rare and unseen attack types."""
    tree = train_attack_tree(spark, data_dir)
    prediction_col = predicted_class(tree).alias("predicted")
    predictions = _read_connection_deliveries(spark, data_dir).select(
        "message_id", CONNECTIONS.label, prediction_col
    )
    return evaluation.class_accuracy(predictions.distinct(), tree)


def plan_accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the plan tree's feed accuracy by device, genre and other segments, to find where it underperforms."""
    feed = clean(read_table(spark, data_dir, "viewing_feed"), VIEWING)
    return evaluation.segment_accuracy(feed, train_plan_tree(spark, data_dir))


def plan_rule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the plan tree's decision rules as text, with row counts and accuracy on the training data and the feed.

    When accuracy falls, this shows which rules no longer hold, such as a spending threshold after a price rise.
    """
    feed = clean(read_table(spark, data_dir, "viewing_feed"), VIEWING)
    rules = evaluation.rule_accuracy(feed, train_plan_tree(spark, data_dir))
    return rules.withColumnsRenamed(
        {
            "predicted": "predicted_plan",
            "n_rows": "feed_rows",
            "accuracy": "feed_accuracy",
        }
    )


def predict_viewer_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session predictions to one plan per viewer, to find accounts whose usage matches a different plan."""
    history = clean(
        read_table(spark, data_dir, "viewing_history"), VIEWING, keep=["viewer_id"]
    )
    viewer_predictions = evaluation.vote_by_entity(
        history, train_plan_tree(spark, data_dir), "viewer_id"
    )
    return viewer_predictions.withColumnsRenamed(
        {"recorded": "recorded_plan", "predicted": "predicted_plan"}
    )


def accuracy_floor_and_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the majority-class baseline and the maximum achievable accuracy for each training table."""
    tables = {"viewing_history": VIEWING, "connection_records": CONNECTIONS}
    return union_sources(
        {
            name: accuracy_bounds(clean(read_table(spark, data_dir, name), spec), spec)
            for name, spec in tables.items()
        }
    )


def category_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate single-column lookup rules on the training data and the feed, as baselines for the attack tree."""
    records = fill_categories(
        read_table(spark, data_dir, "connection_records"), CONNECTIONS.categories
    )
    feed = fill_categories(
        read_table(spark, data_dir, "connection_feed"), CONNECTIONS.categories
    )
    distinct_messages = feed.select("message_id", *CONNECTIONS.indexed).distinct()
    report = lookup_rule_accuracy(records, distinct_messages, CONNECTIONS)
    return report.withColumnsRenamed(
        {"later_rows": "feed_rows", "later_accuracy": "feed_accuracy"}
    )
