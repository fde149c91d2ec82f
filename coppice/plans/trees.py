"""Jobs that train, save and explain the two classifiers."""

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, to_date, trunc

from coppice.datasets import (
    ATTACK_TREE_SETTINGS,
    CONNECTIONS,
    PLAN_TREE_SETTINGS,
    VIEWING,
)
from coppice.operators.baselines import class_lift
from coppice.operators.cleaning import clean, find_infinite_numbers
from coppice.operators.evaluation import accuracy, compare_trees, unseen_routing
from coppice.operators.export import build_mllib_pipeline
from coppice.operators.inspection import importance_table, node_table
from coppice.operators.scoring import predicted_class
from coppice.operators.shaping import content_digest, report_table, union_sources
from coppice.operators.splits import best_thresholds, grow_exact_tree
from coppice.operators.training import (
    fit_tree,
    train,
    train_on_finite,
    cached_training_rows,
)
from coppice.operators.tree import Tree
from coppice.operators.volume import ensure_min_partitions
from coppice.sources.models import ModelStore
from coppice.sources.stored_table import VersionedTable
from coppice.sources.tables import read_table
from coppice.workspace import cached, resolve_output_folder

_NODE_COLUMNS = (
    "node_id",
    "depth",
    "feature",
    "threshold",
    "left_values",
    "n_rows",
    "n_correct",
)


def train_plan_tree(spark: SparkSession, data_dir: str) -> Tree:
    """Train the subscription-plan tree on the full viewing history."""
    return train(
        read_table(spark, data_dir, "viewing_history"), VIEWING, PLAN_TREE_SETTINGS
    )


def train_attack_tree(spark: SparkSession, data_dir: str) -> Tree:
    """Train the attack tree on all connection records."""
    return train(
        read_table(spark, data_dir, "connection_records"),
        CONNECTIONS,
        ATTACK_TREE_SETTINGS,
    )


def fit_plan_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the subscription-plan tree, save it with its vocabularies to ``output/model``, and return its nodes."""
    tree = train_plan_tree(spark, data_dir)
    ModelStore(spark, f"{resolve_output_folder(spark, output)}/model").publish(tree)
    return node_table(spark, tree).select(
        *_NODE_COLUMNS, col("predicted").alias("predicted_plan")
    )


def fit_connection_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the 64-bin attack tree, save it with its vocabularies to ``output/model``, and return its nodes."""
    tree = train_attack_tree(spark, data_dir)
    ModelStore(spark, f"{resolve_output_folder(spark, output)}/model").publish(tree)
    return node_table(spark, tree).select(
        *_NODE_COLUMNS, col("predicted").alias("predicted_label")
    )


def retrain_plan_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain the plan model on the history and the feed, publish it, and return metrics for every version.

    The first run also publishes version 1, trained on the history only. Each version refits its vocabularies and uses
    as many bins as they require. Rows with infinite values are quarantined per model version in ``output/quarantine``.
    Versions are published atomically to ``output/model``. Publishing is skipped if the latest version was trained on
    identical data, for example after a scheduler retry.
    """
    folder = resolve_output_folder(spark, output)
    model_store = ModelStore(spark, f"{folder}/model")

    def get_quarantine_table(version: int) -> VersionedTable:
        return VersionedTable(spark, f"{folder}/quarantine/model-{version}")

    def train_and_publish(*tables: str) -> None:
        raw_df = union_sources(
            {
                t: read_table(spark, data_dir, t).select("session_id", *VIEWING.columns)
                for t in tables
            }
        )
        fingerprint = f"{' and '.join(tables)}: {content_digest(raw_df)}"
        if model_store.versions() and model_store.trained_on() == fingerprint:
            return
        get_quarantine_table(model_store.next_version()).replace(
            find_infinite_numbers(raw_df, VIEWING.numbers)
        )
        train_df = clean(ensure_min_partitions(raw_df), VIEWING)
        model_store.publish(
            train_on_finite(
                train_df, VIEWING, replace(PLAN_TREE_SETTINGS, widen_bins=True)
            ),
            trained_on=fingerprint,
        )

    def summarize_version(version: int) -> tuple:
        tree = model_store.load(version)
        n_rejected = get_quarantine_table(version).read().count()
        return (
            version,
            tree.train_rows,
            n_rejected,
            len(tree.classes),
            tree.max_bins,
            tree.train_accuracy,
        )

    if not model_store.versions():
        train_and_publish("viewing_history")
    train_and_publish("viewing_history", "viewing_feed")
    return report_table(
        spark,
        map(summarize_version, model_store.versions()),
        "model_version int, train_rows long, rejected_rows long, n_classes int, max_bins int, train_accuracy double",
    )


def backtest_plan_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining, comparing each model's next-month accuracy with that of the first model.

    Each month after the first is scored by a tree whose vocabularies, bins and splits are fit on earlier months only.
    ``stale_accuracy`` is the first tree's accuracy on the same month. Sessions with a null timestamp are excluded.
    """
    history_df = read_table(spark, data_dir, "viewing_history").filter(
        isnotnull("watched_at")
    )
    with_month_df = ensure_min_partitions(
        history_df.select(
            trunc(to_date("watched_at"), "month").alias("month"), *VIEWING.columns
        )
    )
    records, baseline_tree = [], None
    with cached(clean(with_month_df, VIEWING, keep=["month"])) as cleaned_df:
        for month, n_rows in sorted(cleaned_df.groupBy("month").count().collect())[1:]:
            tree = fit_tree(
                cleaned_df.filter(col("month") < month), VIEWING, PLAN_TREE_SETTINGS
            ).tree
            baseline_tree = baseline_tree or tree
            test_accuracy, stale_accuracy = (
                cleaned_df.filter(col("month") == month)
                .agg(accuracy(tree), accuracy(baseline_tree))
                .first()
            )
            records.append(
                (
                    month,
                    tree.train_rows,
                    n_rows,
                    tree.train_accuracy,
                    test_accuracy,
                    stale_accuracy,
                )
            )
    schema = (
        "month_start date, train_rows long, test_rows long, train_accuracy double, test_accuracy double, "
        "stale_accuracy double"
    )
    return report_table(spark, records, schema)


def audit_unseen_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the plan model as an MLlib pipeline and report how many predictions depend on unseen category values.

    The pipeline is saved to ``output/pipeline``, which must not exist yet. It is then reloaded with
    ``PipelineModel.load`` and must match the tree's prediction for every feed session. Unseen values are routed right
    at every split; ``n_changed`` counts the sessions whose predicted plan would change if routed left at that node.
    """
    with cached_training_rows(
        read_table(spark, data_dir, "viewing_history"), VIEWING
    ) as train_df:
        fit_result = fit_tree(
            train_df, VIEWING, replace(PLAN_TREE_SETTINGS, stock_routing=True)
        )
    pipeline_path = f"{resolve_output_folder(spark, output)}/pipeline"
    build_mllib_pipeline(fit_result).save(pipeline_path)

    feed_df = clean(read_table(spark, data_dir, "viewing_feed"), VIEWING)
    scored_df = PipelineModel.load(pipeline_path).transform(feed_df)
    if n_mismatches := scored_df.filter(
        ~col("predicted").eqNullSafe(predicted_class(fit_result.tree))
    ).count():
        raise RuntimeError(
            f"the pipeline in {pipeline_path} differs from the tree on {n_mismatches} session(s)"
        )
    nodes_df = node_table(spark, fit_result.tree).join(
        unseen_routing(feed_df, fit_result.tree), "node_id"
    )
    return nodes_df.drop("depth", "n_correct", "gini").withColumnsRenamed(
        {"predicted": "predicted_plan", "n_reached": "feed_rows"}
    )


def grow_exact_plan_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an exact-split plan tree that is reproducible across clusters and a baseline for the binned tree."""
    with cached_training_rows(
        read_table(spark, data_dir, "viewing_history"), VIEWING
    ) as train_df:
        tree = grow_exact_tree(train_df, VIEWING, PLAN_TREE_SETTINGS.max_depth)
    return node_table(spark, tree).select(
        "node_id",
        "depth",
        "feature",
        "threshold",
        get("left_values", 0).alias("category_value"),
        "n_rows",
        "gini",
        col("predicted").alias("predicted_plan"),
    )


def compare_exact_plan_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the binned and exact plan trees to measure the accuracy lost to binning on the history and the feed.

    ``n_changed`` counts the feed sessions for which a tree's prediction differs from the exact tree's.
    """
    with cached_training_rows(
        read_table(spark, data_dir, "viewing_history"), VIEWING
    ) as train_df:
        exact_tree = grow_exact_tree(train_df, VIEWING, PLAN_TREE_SETTINGS.max_depth)
        binned_tree = fit_tree(train_df, VIEWING, PLAN_TREE_SETTINGS).tree
    feed_df = clean(read_table(spark, data_dir, "viewing_feed"), VIEWING)
    trees = {"exact": exact_tree, "binned": binned_tree}
    records = [
        (
            method,
            len(tree.nodes),
            tree.train_accuracy,
            feed_metrics.n_rows,
            feed_metrics.accuracy,
            feed_metrics.n_changed,
        )
        for (method, tree), feed_metrics in zip(
            trees.items(), compare_trees(feed_df, list(trees.values()))
        )
    ]
    schema = "method string, n_nodes int, train_accuracy double, feed_rows long, feed_accuracy double, n_changed long"
    return report_table(spark, records, schema)


def best_connection_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best split threshold for each numeric connection feature, to show which features are predictive."""
    return best_thresholds(
        read_table(spark, data_dir, "connection_records"), CONNECTIONS
    )


def plan_counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate plans by category value to explain the tree's categorical splits."""
    return class_lift(
        clean(read_table(spark, data_dir, "viewing_history"), VIEWING), VIEWING
    )


def connection_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attack tree's importance for each of the 41 features, including unused ones."""
    return importance_table(spark, train_attack_tree(spark, data_dir))
