from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from coppice.datasets import VIEWING
from coppice.operators.evaluation import accuracy
from coppice.operators.shaping import report_table
from coppice.operators.splits import best_thresholds, grow_exact_tree, score_candidates
from coppice.operators.training import UntrainableError
from coppice.operators.tree import Split
from coppice.plans import trees
from coppice.specs import FeatureSpec
from tests.brute_force import read_clean_rows, gini, fit_greedy_tree
from tests.compare import assert_same_rows

SPEC = FeatureSpec(("x", "y", "kind", "label"), "label", categories=("kind",))


def table(spark, rows):
    return report_table(spark, rows, "x double, y double, kind string, label string")


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_exact_tree_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    nodes = fit_greedy_tree(
        read_clean_rows(data_dir, "viewing_history", VIEWING), VIEWING
    )
    for node in nodes.values():
        node["value"] = node["left_values"] and node["left_values"][0]
    fields = ("depth", "feature", "threshold", "value", "n_rows", "gini", "predicted")
    expected = [(node_id, *map(node.get, fields)) for node_id, node in nodes.items()]
    assert_same_rows(trees.grow_exact_plan_tree(spark, data_dir).collect(), expected)


def test_breaks_ties_by_lowest_feature_index_then_smallest_value(spark):
    tied_rows = [(1.0, 1.0, "k", "a"), (2.0, 2.0, "k", "b"), (3.0, 3.0, "k", "a")]
    assert grow_exact_tree(table(spark, tied_rows), SPEC, max_depth=1).nodes[
        1
    ].split == Split("x", 1.0)
    categorical_df = table(
        spark, [(1.0, 1.0, "\U0001f600", "a"), (2.0, 2.0, "～", "b")]
    )
    tree = grow_exact_tree(categorical_df, SPEC)
    assert tree.nodes[1].split == Split("kind", left_values=["～"])
    assert categorical_df.agg(accuracy(tree)).first()[0] == 1.0


def test_node_stays_a_leaf_when_no_split_reduces_impurity(spark):
    xor_rows = [
        (float(x), float(y), "k", "a" if x == y else None)
        for x in (0, 1)
        for y in (0, 1)
    ]
    tree = grow_exact_tree(table(spark, xor_rows), SPEC)
    assert (list(tree.nodes), tree.class_of(tree.nodes[1])) == ([1], "a")


def test_empty_input_raises_untrainable_error(spark):
    with pytest.raises(UntrainableError, match="no rows"):
        grow_exact_tree(table(spark, []), SPEC)


def test_selects_smallest_threshold_when_all_tie(spark):
    raw_df = spark.range(5000).select(
        col("id").cast("string").alias("x"), lit("a").alias("label")
    )
    assert best_thresholds(raw_df, FeatureSpec(("x", "label"), "label")).collect() == [
        ("x", 0.0, 1, 4999, 0.0)
    ]


def test_best_thresholds_handles_high_cardinality_labels(spark):
    spec = FeatureSpec(("x", "label"), "label")
    rows = [
        {"x": i % 37, "label": str(i if i % 37 < 20 else i % 5)} for i in range(6000)
    ]
    root, left, right = (
        node for _, node in sorted(fit_greedy_tree(rows, spec, max_depth=1).items())
    )
    impurity = (left["n_rows"] * left["gini"] + right["n_rows"] * right["gini"]) / len(
        rows
    )
    raw_df = report_table(
        spark, [(str(row["x"]), row["label"]) for row in rows], "x string, label string"
    )
    expected = (
        "x",
        float(root["threshold"]),
        left["n_rows"],
        right["n_rows"],
        impurity,
    )
    assert_same_rows(best_thresholds(raw_df, spec).collect(), [expected])


def test_impurity_keeps_precision_for_extremely_unbalanced_split(spark):
    class_counts = {1.0: {"a": 3 * 10**12 + 1, "b": 10**12 + 7}, 2.0: {"a": 1, "b": 2}}
    count_rows = [
        (1, 0, value, None, label, n)
        for value, counts in class_counts.items()
        for label, n in counts.items()
    ]
    schema = "_node int, slot int, threshold double, category_value string, _class string, n long"
    actual = (
        score_candidates(report_table(spark, count_rows, schema))
        .filter("threshold = 1")
        .first()
    )
    exact_counts = [
        Counter({label: Fraction(n) for label, n in counts.items()})
        for counts in class_counts.values()
    ]
    expected = sum(counts.total() * gini(counts) for counts in exact_counts) / sum(
        counts.total() for counts in exact_counts
    )
    assert actual.split_gini == pytest.approx(float(expected), abs=1e-15, rel=0)


def test_tree_with_high_cardinality_labels_lists_only_predicted_classes(spark):
    rows = [(0.0, 0.0, "k", f"rare {i}") for i in range(21_000)] + [
        (1.0, 0.0, "k", "usual")
    ] * 3000
    tree = grow_exact_tree(table(spark, rows), SPEC)
    assert tree.classes == ["rare 0", "usual", None]
    root_gini = 1 - (21_000 + 3000**2) / 24_000**2
    assert_same_rows(
        [(node.n_rows, node.gini, tree.class_of(node)) for node in tree.nodes.values()],
        [
            (24_000, root_gini, "usual"),
            (21_000, 1 - 1 / 21_000, "rare 0"),
            (3000, 0.0, "usual"),
        ],
    )
