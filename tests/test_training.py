import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col

from coppice.datasets import ATTACK_TREE_SETTINGS, VIEWING
from coppice.operators.assembly import feature_columns
from coppice.operators.cleaning import clean
from coppice.operators.evaluation import accuracy, segment_accuracy
from coppice.operators.inspection import rule_table
from coppice.operators.scoring import count_unseen, mark_unseen, score
from coppice.operators.shaping import report_table
from coppice.operators.training import UntrainableError, fit_tree, train
from coppice.operators.tree import Node, Split, Tree
from coppice.sources.models import ModelStore
from coppice.sources.tables import read_table
from coppice.specs import FeatureSpec, TreeSettings
from tests.compare import assert_same_rows, physical_plan

SPEC = FeatureSpec(("kind", "x", "label"), "label", categories=("kind",))


def table(spark, rows):
    return report_table(spark, rows, "kind string, x double, label string")


@pytest.fixture(scope="module")
def history(spark, trainable_dir):
    return clean(read_table(spark, trainable_dir, "viewing_history"), VIEWING)


@pytest.fixture(scope="module")
def fit(history):
    return fit_tree(history, VIEWING)


def fit_mllib_reference(df, spec, max_bins=32):
    """Fit an equivalent reference model using only built-in MLlib stages."""
    indexed_cols = list(spec.indexed)
    indexer = StringIndexer(
        inputCols=indexed_cols,
        outputCols=[f"{name}_idx" for name in indexed_cols],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=feature_columns(spec), outputCol="features")
    classifier = DecisionTreeClassifier(
        labelCol=f"{spec.label}_idx", maxBins=max_bins, seed=42
    )
    return Pipeline(stages=[indexer, assembler, classifier]).fit(df)


@pytest.fixture(scope="module")
def stock_model(history):
    return fit_mllib_reference(history, VIEWING)


def test_tree_matches_mllib_pipeline(fit, stock_model):
    mllib_tree = stock_model.stages[-1]
    assert (
        fit.model.toDebugString.splitlines()[1:]
        == mllib_tree.toDebugString.splitlines()[1:]
    )
    assert (len(fit.tree.nodes), len(fit.tree.classes)) == (
        mllib_tree.numNodes,
        mllib_tree.numClasses,
    )
    assert list(fit.tree.importances().values()) == pytest.approx(
        mllib_tree.featureImportances.toArray()
    )
    assert fit.seconds > 0


def test_low_cardinality_categorical_splits_match_mllib(spark, small_dir):
    spec = FeatureSpec(
        ("protocol_type", "land", "src_bytes", "label"),
        "label",
        categories=("protocol_type", "land"),
    )
    df = clean(
        read_table(spark, small_dir, "connection_records"), spec, keep=["record_id"]
    )
    tree = fit_tree(df, spec, ATTACK_TREE_SETTINGS).tree
    expected_df = (
        fit_mllib_reference(df, spec, 64)
        .transform(df)
        .select("record_id", vector_to_array("probability"))
    )
    assert tree.split_counts()["protocol_type"] > 0
    assert_same_rows(
        score(df, tree).select("record_id", "probability").collect(),
        expected_df.collect(),
    )


def test_compiled_scoring_matches_mllib_on_known_categories_and_any_numeric_value(
    spark, trainable_dir, fit, stock_model
):
    deliveries_df = clean(
        read_table(spark, trainable_dir, "viewing_feed"), VIEWING, keep=["delivery_id"]
    )
    feed_df = mark_unseen(deliveries_df, fit.tree).filter(count_unseen(fit.tree) == 0)
    expected_df = stock_model.transform(feed_df).select(
        "delivery_id",
        col("prediction").cast("int"),
        vector_to_array("probability"),
        vector_to_array("rawPrediction").cast("array<long>"),
    )
    actual_df = score(feed_df, fit.tree).select(
        "delivery_id", "prediction", "probability", "class_counts"
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_stock_routing_matches_mllib_on_unseen_categories(
    spark, trainable_dir, history, stock_model
):
    tree = fit_tree(history, VIEWING, TreeSettings(stock_routing=True)).tree
    feed_df = clean(
        read_table(spark, trainable_dir, "viewing_feed"), VIEWING, keep=["delivery_id"]
    )
    expected_df = stock_model.transform(feed_df).select(
        "delivery_id", vector_to_array("probability")
    )
    assert not mark_unseen(feed_df, tree).filter(count_unseen(tree) > 0).isEmpty()
    assert_same_rows(
        score(feed_df, tree).select("delivery_id", "probability").collect(),
        expected_df.collect(),
    )


def test_accuracy_matches_mllib_evaluator_and_leaf_counts(history, fit, stock_model):
    evaluator = MulticlassClassificationEvaluator(
        labelCol="subscription_plan_idx", metricName="accuracy"
    )
    expected = pytest.approx(evaluator.evaluate(stock_model.transform(history)))
    assert (
        history.agg(accuracy(fit.tree)).first()[0]
        == fit.tree.train_accuracy
        == expected
    )
    assert math.isnan(history.limit(0).agg(accuracy(fit.tree)).first()[0])


def test_scoring_prunes_columns_not_used_in_splits(history):
    stump = Tree(
        VIEWING,
        ["a", None],
        {1: Node([2, 2], Split("age", 30.0)), 2: Node([2, 0]), 3: Node([0, 2])},
    )
    plan = physical_plan(score(history, stump).select("predicted"))
    assert "ReadSchema: struct<age:string>" in plan
    assert "UDF" not in plan


def test_rule_table_lists_decision_path_for_each_leaf(spark):
    splits = {
        1: Node([5, 4], Split("x", 0.1 + 0.2)),
        3: Node([1, 4], Split("kind", left_values=["a", "b"])),
    }
    tree = Tree(
        SPEC,
        ["yes", None],
        splits | {2: Node([4, 0]), 6: Node([1, 3]), 7: Node([0, 1])},
    )
    assert rule_table(spark, tree).collect() == [
        (2, "x <= 0.3", "yes", 4, 1.0),
        (6, "x > 0.3 and kind in ['a', 'b']", None, 4, 0.75),
        (7, "x > 0.3 and kind not in ['a', 'b']", None, 1, 1.0),
    ]


def test_model_store_round_trips_trees_and_retains_earlier_versions(
    spark, tmp_path, fit
):
    models = ModelStore(spark, str(tmp_path))
    second_tree = Tree(
        SPEC,
        [None],
        {1: Node([2**40], Split("x", math.inf)), 2: Node([2**40]), 3: Node([0])},
    )
    models.publish(fit.tree)
    models.publish(second_tree)
    assert (models.load(1), models.load()) == (fit.tree, second_tree)
    assert models.first_or_train(lambda: pytest.fail("trained again")) == fit.tree


def test_null_label_can_be_predicted_and_unseen_categories_route_right(spark):
    tree = fit_tree(
        table(spark, [("a", 0.0, "x")] * 5 + [("b", 0.0, None)] * 5), SPEC
    ).tree
    assert tree.classes == ["x", None]
    scored_df = score(
        mark_unseen(table(spark, [(kind, 0.0, None) for kind in "abc"]), tree), tree
    )
    assert scored_df.select(
        "predicted", "confidence", count_unseen(tree)
    ).collect() == [
        ("x", 1.0, 0),
        (None, 1.0, 0),
        (None, 1.0, 1),
    ]


@pytest.mark.parametrize("special", "aj")
def test_unseen_categories_are_not_routed_to_single_category_branch(spark, special):
    rows = [
        (kind, 0.0, "rare" if kind == special else "usual") for kind in "abcdefghij"
    ] * 3
    tree = fit_tree(table(spark, rows), SPEC).tree
    assert tree.nodes[1].split == Split("kind", left_values=[special])
    assert score(table(spark, [("new", 0.0, None)]), tree).first().predicted == "usual"


@pytest.mark.parametrize("label", ["only", None])
def test_single_class_produces_single_leaf(spark, label):
    df = table(spark, [("a", 1.0, label), ("b", 2.0, label)] * 2)
    tree = fit_tree(df, SPEC).tree
    assert (
        list(tree.nodes),
        tree.train_accuracy,
        set(tree.importances().values()),
    ) == ([1], 1.0, {0.0})
    assert {row.predicted for row in score(df, tree).collect()} == {label}
    assert df.agg(accuracy(tree)).first()[0] == 1.0


@pytest.mark.parametrize(
    "roles", [{}, {"categories": ("value",)}, {"flags": ("value",)}], ids=str
)
def test_trains_on_single_feature_of_any_type(spark, roles):
    raw_df = report_table(
        spark, [("0", "no"), ("1", "yes")] * 4, "value string, label string"
    )
    assert (
        train(raw_df, FeatureSpec(("value", "label"), "label", **roles)).train_accuracy
        == 1.0
    )


def make_rows_with_cardinality(cardinality):
    return [(f"v{i}", 0.0, "ab"[i % 2]) for i in range(cardinality)] * 2


@pytest.mark.parametrize("max_bins", [32, 64])
def test_categorical_cardinality_must_be_below_max_bins(spark, max_bins):
    settings = TreeSettings(max_bins=max_bins)
    assert (
        fit_tree(
            table(spark, make_rows_with_cardinality(max_bins - 1)), SPEC, settings
        ).tree.max_bins
        == max_bins
    )
    with pytest.raises(
        UntrainableError, match=f"kind has {max_bins} values, .* at most {max_bins - 1}"
    ):
        fit_tree(table(spark, make_rows_with_cardinality(max_bins)), SPEC, settings)


@pytest.mark.parametrize("stock_routing", [False, True])
@pytest.mark.parametrize("n_rows", [1, 2, 3])
def test_trains_when_cardinality_equals_row_count(spark, n_rows, stock_routing):
    tree = fit_tree(
        table(spark, make_rows_with_cardinality(n_rows)[:n_rows]),
        SPEC,
        TreeSettings(stock_routing=stock_routing),
    ).tree
    assert (tree.train_rows, tree.train_accuracy) == (n_rows, 1.0)


def test_widen_bins_increases_max_bins_to_fit_cardinality(spark):
    assert (
        fit_tree(
            table(spark, make_rows_with_cardinality(40)),
            SPEC,
            TreeSettings(widen_bins=True),
        ).tree.max_bins
        == 41
    )


@pytest.mark.parametrize(
    ("rows", "cause"),
    [
        ([], "there are no rows"),
        (
            [("a", -math.inf, "x"), ("a", math.inf, "y"), ("a", 1.0, "y")],
            r"x is infinite in 2 row",
        ),
        (
            [("a", math.inf, "x"), *make_rows_with_cardinality(31)],
            "x is infinite in 1 row.*; kind has 32 values",
        ),
    ],
)
def test_invalid_training_data_raises_descriptive_error(spark, rows, cause):
    with pytest.raises(UntrainableError, match=cause):
        fit_tree(table(spark, rows), SPEC)


def test_high_cardinality_vocabulary_remains_dataframe_through_fit_save_and_score(
    spark, tmp_path
):
    models = ModelStore(spark, str(tmp_path))
    rows = [(f"v{i}", 0.0, "b" if str(i) < "8" else "a") for i in range(300)] * 2
    models.publish(
        fit_tree(table(spark, rows), SPEC, TreeSettings(widen_bins=True)).tree
    )
    tree = models.load()
    assert (tree.vocabularies, tree.wide_values.count(), tree.train_accuracy) == (
        {},
        300,
        1.0,
    )
    eval_df = table(spark, [("v7", 0.0, "b"), ("v8", 0.0, "b"), ("new", 0.0, "c")])
    assert_same_rows(
        segment_accuracy(eval_df, tree)
        .select("category_value", "seen", "accuracy")
        .collect(),
        [("v7", True, 1.0), ("v8", True, 0.0), ("new", False, 0.0)],
    )


def test_trains_on_high_cardinality_label(spark):
    rows = [("a", 0.0, str(i)) for i in range(21_000)] + [("b", 0.0, "x")] * 900
    tree = fit_tree(table(spark, rows), SPEC).tree
    assert (len(tree.classes), tree.train_accuracy) == (21_002, 901 / 21_900)


def test_training_releases_cache_on_failure(spark, awkward_dir):
    with pytest.raises(UntrainableError, match="infinite"):
        train(read_table(spark, awkward_dir, "viewing_history"), VIEWING)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
