"""Scoring cleaned rows with a fitted tree.

The tree is compiled into a nested ``CASE`` expression. Scoring therefore runs in generated code, builds no feature
vectors, reads only the columns that the tree splits on, supports streaming, and handles unseen and infinite values.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, isnull, lit, when

from coppice.functions.literals import array_literal
from coppice.operators.joins import lookup_join
from coppice.operators.tree import ROOT, Split, Tree, children


def _goes_left(split: Split) -> Column:
    feature = col(split.feature)
    return (
        feature <= split.threshold
        if split.left_values is None
        else feature.isin(split.left_values)
    )


def route_to_leaf(
    splits: Mapping[int, Split],
    value_fn: Callable[[int], object] = int,
    node_id: int = ROOT,
) -> Column:
    """Build an expression that routes a row to its leaf and returns ``value_fn(leaf_id)``, by default the ID itself."""
    if node_id not in splits:
        return lit(value_fn(node_id))
    left, right = (
        route_to_leaf(splits, value_fn, child) for child in children(node_id)
    )
    return when(_goes_left(splits[node_id]), left).otherwise(right)


def predicted_class(tree: Tree, start_node_id: int = ROOT) -> Column:
    """Return the class name predicted by the subtree at ``start_node_id``, or null for the unseen-label class."""
    return route_to_leaf(
        tree.splits, lambda node_id: tree.class_of(tree.nodes[node_id]), start_node_id
    ).cast("string")


def actual_class(tree: Tree) -> Column:
    """Return a row's label, or null (the unseen-label class) if it did not occur in training."""
    label = col(tree.spec.label)
    return when(label.isin(tree.classes[:-1]), label)


def is_correct(tree: Tree) -> Column:
    """Return whether the predicted class matches the actual class, using null-safe equality."""
    return predicted_class(tree).eqNullSafe(actual_class(tree))


def mark_unseen(df: DataFrame, tree: Tree) -> DataFrame:
    """Add ``unseen``, an array with one out-of-vocabulary flag per categorical feature, in feature order."""
    if tree.vocabularies is None:
        raise ValueError(
            "this tree was grown without vocabularies, so it cannot tell which values it has seen"
        )
    is_unseen = {
        name: ~col(name).isin(values) for name, values in tree.vocabularies.items()
    }
    for name in tree.wide_categories:
        vocabulary_df = tree.wide_values.filter(col("column_name") == name)
        df = lookup_join(
            df,
            vocabulary_df.select("category_value", "idx").toDF(name, f"_{name}_idx"),
            [name],
            "left",
        )
        is_unseen[name] = isnull(f"_{name}_idx")
    unseen_flags = array(*(is_unseen[name] for name in tree.spec.categories)).cast(
        "array<boolean>"
    )
    return df.withColumn("unseen", unseen_flags).drop(
        *(f"_{name}_idx" for name in tree.wide_categories)
    )


def count_unseen(tree: Tree) -> Column:
    """Count the out-of-vocabulary categorical values in each row of :func:`mark_unseen` output."""
    return sum(
        (col("unseen")[idx].cast("int") for idx in range(len(tree.spec.categories))),
        lit(0),
    )


def score(df: DataFrame, tree: Tree) -> DataFrame:
    """Add prediction columns based on the training class distribution of each row's leaf.

    ``class_counts`` holds the training row count per class, in ``tree.classes`` order, and ``probability`` the class
    proportions. ``predicted`` is the majority class, ``prediction`` its index and ``confidence`` its probability.
    """
    leaf_indices = {node_id: idx for idx, node_id in enumerate(tree.leaves)}
    leaves = tree.leaves.values()
    leaf_outputs = {
        "class_counts": array_literal(
            [leaf.counts for leaf in leaves], "array<array<bigint>>"
        ),
        "probability": array_literal(
            [leaf.shares for leaf in leaves], "array<array<double>>"
        ),
        "predicted": array_literal([tree.class_of(leaf) for leaf in leaves]),
        "prediction": array_literal([leaf.prediction for leaf in leaves], "array<int>"),
        "confidence": array_literal(
            [max(leaf.shares) for leaf in leaves], "array<double>"
        ),
    }
    routed_df = df.withColumn("_leaf", route_to_leaf(tree.splits, leaf_indices.get))
    return routed_df.withColumns(
        {name: get(values, "_leaf") for name, values in leaf_outputs.items()}
    ).drop("_leaf")
