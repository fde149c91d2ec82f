"""Fitting a binned decision tree."""

import json
import logging
import time
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, greatest, least, lit

from coppice.functions.parsing import is_infinite
from coppice.operators.assembly import assemble_for_mllib, feature_columns
from coppice.operators.bins import MAX_CODES
from coppice.operators.cleaning import clean
from coppice.operators.growing import MAX_BINS, grow_binned_tree
from coppice.operators.tree import ROOT, Node, Split, Tree, children
from coppice.operators.vocabulary import Encoder
from coppice.operators.volume import ensure_min_partitions, replicate
from coppice.specs import FeatureSpec, TreeSettings
from coppice.workspace import cached

logger = logging.getLogger(__name__)

# Helper column that flags rows containing an infinite value.
_INFINITE = "_infinite"


class UntrainableError(ValueError):
    """Raised when the data cannot be used for training. The message lists every cause found."""

    def __init__(self, *causes: str) -> None:
        super().__init__(f"cannot train: {'; '.join(causes)}")


@dataclass(frozen=True)
class FitResult:
    """A fitted model, as a :class:`Tree` and as an MLlib model, with the wall time of indexing and fitting."""

    tree: Tree
    model: DecisionTreeClassificationModel
    seconds: float


def cached_training_rows(
    raw_df: DataFrame, spec: FeatureSpec
) -> AbstractContextManager[DataFrame]:
    """Clean a raw table and cache it for the duration of a ``with`` block, so its strings are parsed only once."""
    return cached(clean(ensure_min_partitions(raw_df.select(*spec.columns)), spec))


def train(
    raw_df: DataFrame, spec: FeatureSpec, settings: TreeSettings = TreeSettings()
) -> Tree:
    """Clean a raw table and fit a tree on all of its rows."""
    with cached_training_rows(raw_df, spec) as cleaned_df:
        return fit_tree(cleaned_df, spec, settings).tree


def train_on_finite(
    rows: DataFrame, spec: FeatureSpec, settings: TreeSettings = TreeSettings()
) -> Tree:
    """Fit a tree on cleaned rows, excluding those that contain an infinite value."""
    with cached(rows.withColumn(_INFINITE, _has_infinite_number(spec))) as flagged_df:
        return fit_tree(flagged_df.filter(~col(_INFINITE)), spec, settings).tree


def fit_tree(
    rows: DataFrame, spec: FeatureSpec, settings: TreeSettings = TreeSettings()
) -> FitResult:
    """Index cleaned rows and fit a tree, using their existing partitioning.

    The input is scanned several times, so cache it if it is expensive to compute. A single distributed pass counts all
    values and validates the rows, so invalid input raises :class:`UntrainableError` before any expensive work starts.
    For a high-cardinality vocabulary, only the fitted tree's classes and split values are collected to the driver.

    The tree is grown on rows packed into bytes. With too many bins or classes for that, training falls back to MLlib's
    estimator, which follows the same rules but needs several times the time and memory.
    """
    start_time = time.perf_counter()
    flagged_df = rows.select(
        spec.label,
        *spec.features,
        _has_infinite_number(spec).cast("string").alias(_INFINITE),
    )
    encoder = Encoder.learn(flagged_df, [*spec.indexed, _INFINITE])
    max_cardinality = max(
        (encoder.spare_index[name] for name in spec.categories), default=0
    )
    max_bins = (
        max(settings.max_bins, max_cardinality + 1)
        if settings.widen_bins
        else settings.max_bins
    )
    _check_trainable(rows, encoder, spec, max_bins)
    estimator = DecisionTreeClassifier(
        labelCol=f"{spec.label}_idx",
        maxDepth=settings.max_depth,
        maxBins=max_bins,
        seed=settings.seed,
    )
    n_rows = encoder.listed[_INFINITE]["false"]
    n_indices = {
        f"{name}_idx": encoder.spare_index[name] + settings.stock_routing
        for name in spec.categories
    }
    n_indices[estimator.getLabelCol()] = encoder.spare_index[spec.label] + 1
    if settings.stock_routing and n_rows == max_cardinality:
        # MLlib caps the bin count at the row count. Duplicate each row at half weight to make room for the spare index.
        duplicated_df = replicate(
            assemble_for_mllib(flagged_df, spec, encoder, declare_spares=True), 2
        )
        model = estimator.setWeightCol("_half").fit(
            duplicated_df.withColumn("_half", lit(0.5))
        )
    elif max_bins > MAX_BINS or n_indices[estimator.getLabelCol()] > MAX_CODES:
        model = estimator.fit(
            assemble_for_mllib(
                flagged_df, spec, encoder, declare_spares=settings.stock_routing
            )
        )
    else:
        indexed_df = encoder.encode(flagged_df).select(
            *feature_columns(spec), estimator.getLabelCol()
        )
        model = grow_binned_tree(indexed_df, n_rows, n_indices, estimator)
    seconds = time.perf_counter() - start_time

    labels = encoder.values_at(spec.label, range(model.numClasses))
    classes = [labels.get(index) for index in range(model.numClasses)]
    nodes = _read_nodes(
        rows.sparkSession, model, spec, encoder, mirror=not settings.stock_routing
    )
    vocabularies = {
        name: list(encoder.listed[name])
        for name in spec.categories
        if name in encoder.listed
    }
    high_card_cols = [name for name in spec.categories if name not in vocabularies]
    high_card_df = (
        encoder.table.filter(col("column_name").isin(high_card_cols))
        if high_card_cols
        else None
    )
    logger.info(
        "fitted %d nodes for %s on %d rows in %.2f s",
        len(nodes),
        spec.label,
        nodes[ROOT].n_rows,
        seconds,
    )
    return FitResult(
        Tree(spec, classes, nodes, vocabularies, max_bins, high_card_df), model, seconds
    )


def _has_infinite_number(spec: FeatureSpec) -> Column:
    """Flag rows with an infinite value in any numeric column.

    Cleaned rows contain no NaN, so checking the greatest and least values is enough. The zeros satisfy Spark's
    two-argument minimum for those functions.
    """
    numeric_cols = [lit(0.0), lit(0.0), *spec.numbers]
    return is_infinite(greatest(*numeric_cols)) | is_infinite(least(*numeric_cols))


def _check_trainable(
    rows: DataFrame, encoder: Encoder, spec: FeatureSpec, max_bins: int
) -> None:
    """Raise if the value counts show that fitting would fail. Rows are rescanned only to report infinite values."""
    if not encoder.listed[_INFINITE]:
        raise UntrainableError("there are no rows")
    causes = []
    if "true" in encoder.listed[_INFINITE]:
        infinite_counts = rows.agg(
            *(count_if(is_infinite(col(name))) for name in spec.numbers)
        ).first()
        causes += [
            f"{name} is infinite in {n} row(s)"
            for name, n in zip(spec.numbers, infinite_counts)
            if n
        ]
    causes += [
        f"{name} has {encoder.spare_index[name]} values, but {max_bins} bins allow at most {max_bins - 1}"
        for name in spec.categories
        if encoder.spare_index[name] >= max_bins
    ]
    if causes:
        raise UntrainableError(*causes)


def _read_nodes(
    spark: SparkSession,
    model: DecisionTreeClassificationModel,
    spec: FeatureSpec,
    encoder: Encoder,
    mirror: bool,
) -> dict[int, Node]:
    """Extract an MLlib model's nodes from the underlying JVM object, since PySpark has no accessor for them.

    MLlib may isolate one category value by sending all others left. Unseen values go right, so they would be grouped
    with that value. With ``mirror``, such splits are flipped so unseen values always follow the side with more values.
    """
    array_to_string = spark.sparkContext._jvm.java.util.Arrays.toString
    nodes = {}

    def to_int_list(java_array) -> list[int]:
        return [int(value) for value in json.loads(array_to_string(java_array))]

    def visit(node_id: int, java_node) -> None:
        counts = to_int_list(java_node.impurityStats().stats())
        if not java_node.numDescendants():
            nodes[node_id] = Node(counts)
            return
        java_split = java_node.split()
        java_children = [java_node.leftChild(), java_node.rightChild()]
        feature = spec.features[java_split.featureIndex()]
        if feature in spec.categories:
            left = set(to_int_list(java_split.leftCategories()))
            n_values = encoder.spare_index[feature]
            if mirror and 2 * len(left) > n_values:
                left = set(range(n_values)) - left
                java_children = java_children[::-1]
            nodes[node_id] = Node(
                counts,
                Split(
                    feature,
                    left_values=sorted(encoder.values_at(feature, left).values()),
                ),
            )
        else:
            nodes[node_id] = Node(
                counts, Split(feature, threshold=java_split.threshold())
            )
        for child_id, java_child in zip(children(node_id), java_children):
            visit(child_id, java_child)

    visit(ROOT, model._java_obj.rootNode())
    return dict(sorted(nodes.items()))
