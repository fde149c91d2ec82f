"""Human-readable reports on a fitted tree's nodes, feature importances and decision rules."""

from pyspark.sql import DataFrame, SparkSession

from coppice.operators.shaping import report_table
from coppice.operators.tree import ROOT, Node, Tree, depth_of

_NODE_SCHEMA = (
    "node_id int, depth int, feature string, threshold double, left_values array<string>, "
    "n_rows long, n_correct long, gini double, predicted string"
)


def node_table(spark: SparkSession, tree: Tree) -> DataFrame:
    """Return one row per node. The root is node 1, and node ``n`` has children ``2n`` (left) and ``2n + 1``."""

    def to_record(node_id: int, node: Node) -> tuple:
        split = (
            (node.split.feature, node.split.threshold, node.split.left_values)
            if node.split
            else (None,) * 3
        )
        return (
            node_id,
            depth_of(node_id),
            *split,
            node.n_rows,
            node.n_correct,
            node.gini,
            tree.class_of(node),
        )

    return report_table(
        spark, (to_record(*entry) for entry in tree.nodes.items()), _NODE_SCHEMA
    )


def importance_table(spark: SparkSession, tree: Tree) -> DataFrame:
    """Return one row per feature with its split count and importance (fraction of the total impurity decrease)."""
    n_splits = tree.split_counts()
    importances = tree.importances()
    records = [
        (name, idx, n_splits[name], importances[name])
        for idx, name in enumerate(tree.spec.features)
    ]
    return report_table(
        spark, records, "feature string, slot int, n_splits int, importance double"
    )


def rule_table(spark: SparkSession, tree: Tree) -> DataFrame:
    """Return one row per leaf with its decision rule, predicted class, training row count and training accuracy."""
    records = [
        (
            node_id,
            " and ".join(_conditions(tree, node_id)),
            tree.class_of(leaf),
            leaf.n_rows,
            max(leaf.shares),
        )
        for node_id, leaf in tree.leaves.items()
    ]
    schema = "node_id int, rule string, predicted string, train_rows long, train_accuracy double"
    return report_table(spark, records, schema)


def _conditions(tree: Tree, node_id: int) -> list[str]:
    if node_id == ROOT:
        return []
    parent_id, is_right_child = divmod(node_id, 2)
    split = tree.nodes[parent_id].split
    if split.left_values is None:
        predicate = f"{'>' if is_right_child else '<='} {split.threshold:.12g}"
    else:
        predicate = f"{'not in' if is_right_child else 'in'} {split.left_values}"
    return [*_conditions(tree, parent_id), f"{split.feature} {predicate}"]
