"""Evaluate a tree's predictions on cleaned rows. Null labels and labels unseen in training form one extra class."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    explode,
    get,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from coppice.functions.literals import array_literal
from coppice.functions.measures import majority_vote, ratio_or_nan
from coppice.operators.inspection import rule_table
from coppice.operators.scoring import (
    actual_class,
    is_correct,
    mark_unseen,
    predicted_class,
    route_to_leaf,
)
from coppice.operators.shaping import report_table, slot_name, stack_columns
from coppice.operators.tree import ROOT, Tree, children, path_to
from coppice.operators.volume import rebalance


def accuracy(tree: Tree) -> Column:
    """Return an aggregate expression for the fraction of correct predictions, or NaN if there are no rows."""
    return ratio_or_nan(F.sum(is_correct(tree).cast("long")), count("*"))


def compare_trees(df: DataFrame, trees: Sequence[Tree]) -> list[Row]:
    """Evaluate several trees trained on the same data in a single pass.

    Returns ``n_rows``, ``accuracy`` and ``n_changed`` (predictions that differ from the first tree's) for each tree.
    """
    predictions = {
        f"_predicted_{i}": predicted_class(tree) for i, tree in enumerate(trees)
    }
    actual = actual_class(max(trees, key=lambda tree: len(tree.classes)))

    def build_metrics(prediction_col: str) -> Column:
        return struct(
            count("*").alias("n_rows"),
            ratio_or_nan(
                count_if(equal_null(prediction_col, actual)), count("*")
            ).alias("accuracy"),
            count_if(~equal_null(prediction_col, "_predicted_0")).alias("n_changed"),
        )

    return list(
        df.withColumns(predictions).agg(*map(build_metrics, predictions)).first()
    )


def confusion_matrix(df: DataFrame, tree: Tree) -> DataFrame:
    """Count rows by ``actual`` and ``predicted`` class, including zero-count cells for all of the tree's classes."""
    cell = struct("predicted", "n_rows")
    classes = report_table(
        df.sparkSession, [(name,) for name in tree.classes], "actual string"
    )
    by_actual = (
        df.groupBy(
            actual_class(tree).alias("actual"), predicted_class(tree).alias("predicted")
        )
        .agg(count("*").alias("n_rows"))
        .unionByName(classes.withColumn("n_rows", lit(0)), allowMissingColumns=True)
        .groupBy("actual")
        .agg(
            collect_list(cell).alias("cells"), F.sum("n_rows").alias("actual_rows")
        )  # at most one cell per leaf
    )
    matching_cells = F.filter(
        "cells", lambda x: x.predicted.eqNullSafe(col("predicted"))
    )
    n_rows = aggregate(
        matching_cells, lit(0).cast("long"), lambda acc, x: acc + x.n_rows
    )
    # Rebalance first, because each of these few rows explodes into a full row of the matrix.
    dense = rebalance(by_actual).withColumn(
        "predicted", explode(array_literal(tree.classes))
    )
    return dense.select("actual", "predicted", n_rows.alias("n_rows"), "actual_rows")


def class_accuracy(scored_df: DataFrame, tree: Tree) -> DataFrame:
    """Compute precision and recall for every label in the tree's training data or in ``scored_df``.

    ``scored_df`` holds labels and ``predicted`` classes. Rows with a null label are excluded, and predictions of the
    extra class are not attributed to any label.
    """
    label = tree.spec.label
    count_columns = ("train_rows", "n_actual", "n_predicted", "n_correct")
    n_rows = col("n_rows")
    is_prediction = col("role") == 1
    # Count each outcome twice: once under its actual label and once under its predicted label.
    label_counts = (
        scored_df.filter(col(label).isNotNull())
        .groupBy(col(label).alias("actual"), "predicted")
        .agg(count("*").alias("n_rows"))
        .select("*", posexplode(array("actual", "predicted")).alias("role", label))
        .select(
            label,
            when(~is_prediction, n_rows).alias("n_actual"),
            when(is_prediction, n_rows).alias("n_predicted"),
            when(is_prediction & (col("actual") == col("predicted")), n_rows).alias(
                "n_correct"
            ),
        )
    )
    train_counts = zip(tree.classes, tree.nodes[ROOT].counts)
    return (
        report_table(
            scored_df.sparkSession, train_counts, f"`{label}` string, train_rows long"
        )
        .unionByName(label_counts, allowMissingColumns=True)
        .filter(col(label).isNotNull())
        .groupBy(label)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_columns))
        .withColumn("class_precision", try_divide("n_correct", "n_predicted"))
        .withColumn("class_recall", try_divide("n_correct", "n_actual"))
    )


def segment_accuracy(df: DataFrame, tree: Tree) -> DataFrame:
    """Compute accuracy per value of each categorical column, and flag whether the value was ``seen`` in training."""
    scored_df = mark_unseen(df, tree).withColumn("correct", is_correct(tree))
    return (
        stack_columns(scored_df, tree.spec.categories, keep=["correct", "unseen"])
        .groupBy(
            "slot",
            col("value").alias("category_value"),
            (~get("unseen", "slot")).alias("seen"),
        )
        .agg(count("*").alias("n_rows"), count_if("correct").alias("n_correct"))
        .select(
            slot_name(tree.spec.categories).alias("column_name"),
            "category_value",
            "seen",
            "n_rows",
            "n_correct",
        )
        .withColumn("accuracy", col("n_correct") / col("n_rows"))
    )


def unseen_routing(df: DataFrame, tree: Tree) -> DataFrame:
    """Report how many rows reach each node (``n_reached``) and how its split routes values unseen in training.

    ``n_unseen`` counts the rows with an unseen value, which go to the right child. ``n_changed`` counts those whose
    prediction would change if they went left.
    """
    node_aggs, leaf = {}, col("_leaf")
    for node_id, split in tree.splits.items():
        if split.left_values is not None:
            in_subtree = leaf.isin(
                [leaf_id for leaf_id in tree.leaves if node_id in path_to(leaf_id)]
            )
            unseen = (
                in_subtree & col("unseen")[tree.spec.categories.index(split.feature)]
            )
            changed = unseen & ~predicted_class(tree, children(node_id)[0]).eqNullSafe(
                col("_predicted")
            )
            node_aggs[node_id] = array(count_if(unseen), count_if(changed))
    routed = mark_unseen(df, tree).withColumns(
        {"_leaf": route_to_leaf(tree.splits), "_predicted": predicted_class(tree)}
    )

    totals = {node_id: np.zeros(3, np.int64) for node_id in tree.nodes}
    for leaf_id, n_rows, *counts in (
        routed.groupBy(leaf).agg(count("*"), *node_aggs.values()).collect()
    ):
        counts_by_node = dict(zip(node_aggs, counts))
        for node_id in path_to(leaf_id):
            totals[node_id] += (n_rows, *counts_by_node.get(node_id, (0, 0)))
    records = [(node_id, *sums.tolist()) for node_id, sums in totals.items()]
    return report_table(
        df.sparkSession,
        records,
        "node_id int, n_reached long, n_unseen long, n_changed long",
    )


def rule_accuracy(df: DataFrame, tree: Tree) -> DataFrame:
    """Return each leaf's rule and training statistics, with ``n_rows`` and ``accuracy`` for the rows routed to it."""
    leaf_metrics = df.groupBy(route_to_leaf(tree.splits).alias("node_id")).agg(
        count("*").alias("n_rows"), accuracy(tree).alias("accuracy")
    )
    return (
        rule_table(df.sparkSession, tree)
        .join(leaf_metrics, "node_id", "left")
        .fillna({"n_rows": 0})
    )


def vote_by_entity(df: DataFrame, tree: Tree, entity_col: str) -> DataFrame:
    """Return the most frequent label (``recorded``) and prediction for each non-null value of ``entity_col``.

    Every step uses partial aggregation, so skew towards one entity adds no cost.
    """
    votes = posexplode(array(tree.spec.label, predicted_class(tree))).alias(
        "is_prediction", "choice"
    )
    choice = col("choice")
    return (
        df.filter(col(entity_col).isNotNull())
        .select(entity_col, votes)
        .groupBy(entity_col, choice)
        .agg(
            F.sum(1 - col("is_prediction")).alias("n_recorded"),
            F.sum("is_prediction").alias("n_predicted"),
        )
        .groupBy(entity_col)
        .agg(
            F.sum("n_recorded").alias("n_rows"),
            majority_vote(choice, col("n_recorded")).value.alias("recorded"),
            majority_vote(choice, col("n_predicted")).alias("winner"),
        )
        .select(
            entity_col,
            "n_rows",
            "recorded",
            col("winner.value").alias("predicted"),
            "winner.votes",
        )
        .withColumn("agrees", col("recorded").eqNullSafe(col("predicted")))
    )
