"""Level-wise training of a binned Gini decision tree from class histograms aggregated on the cluster.

Thresholds, candidate splits, tie-breaking and pruning follow MLlib's ``DecisionTreeClassifier``, so both produce the
same tree for the same partitions. Only the threshold sample and the aggregated histograms are collected to the driver;
their size is bounded by the bin count, class count and depth, regardless of the row count.
"""

import sys
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from coppice.operators.bins import (
    MAX_CODES,
    TreeLevel,
    bin_numeric_columns,
    count_bins,
    pack_rows,
)
from coppice.operators.tree import ROOT, children, depth_of
from coppice.workspace import cached

# A larger-than-expected sample yields a few more bins than requested, and these must still fit in a byte.
MAX_BINS = MAX_CODES // 2

_MIN_SAMPLE_ROWS = 10_000

# A level whose histograms have more cells than this is aggregated in multiple passes.
_CELLS_PER_PASS = 2**22


class _BinSplit(NamedTuple):
    """A node split on the feature at index ``slot``, with the bin mask and class counts of its left child."""

    gain: float
    slot: int
    goes_left: np.ndarray
    left_counts: np.ndarray


def grow_binned_tree(
    indexed: DataFrame,
    n_rows: int,
    cardinalities: Mapping[str, int],
    limits: DecisionTreeClassifier,
) -> DecisionTreeClassificationModel:
    """Fit a decision tree using the max depth, max bins and seed of ``limits``.

    ``indexed`` holds the feature columns in order, followed by the label. ``cardinalities`` gives the number of
    indices for each categorical feature and the label. Bin and class indices must fit in a byte.
    """
    *features, label = indexed.columns
    max_bins = min(limits.getMaxBins(), n_rows)
    n_classes = cardinalities[label]
    thresholds = _choose_thresholds(
        indexed.drop(*cardinalities), n_rows, max_bins, limits.getSeed()
    )
    n_bins = [
        len(thresholds[name]) + 1 if name in thresholds else cardinalities[name]
        for name in features
    ]
    is_numeric = [name in thresholds for name in features]
    nodes_per_pass = max(_CELLS_PER_PASS // (sum(n_bins) * n_classes), 1)

    counts, splits, frontier = {}, {}, [ROOT]
    with cached(
        pack_rows(bin_numeric_columns(indexed, thresholds), [*n_bins, n_classes])
    ) as blocks:
        while frontier:
            for offset in range(0, len(frontier), nodes_per_pass):
                node_ids = frontier[offset : offset + nodes_per_pass]
                histograms = count_bins(
                    blocks,
                    n_bins,
                    n_classes,
                    _tree_levels_to(node_ids, splits),
                    len(node_ids),
                )
                for node_id, *node_histograms in zip(node_ids, *histograms):
                    counts[node_id] = node_histograms[0].sum(axis=0)
                    if limits.getMaxDepth() and (
                        split := _best_split(node_histograms, is_numeric, max_bins)
                    ):
                        splits[node_id] = split
                        counts.update(
                            zip(
                                children(node_id),
                                (
                                    split.left_counts,
                                    counts[node_id] - split.left_counts,
                                ),
                            )
                        )
            child_ids = [
                child
                for node_id in frontier
                if node_id in splits
                for child in children(node_id)
            ]
            frontier = [
                child
                for child in child_ids
                if depth_of(child) < limits.getMaxDepth() and _gini(counts[child]) > 0
            ]
    return _to_mllib_model(
        indexed.sparkSession,
        limits,
        counts,
        splits,
        [thresholds.get(name) for name in features],
    )


def _choose_thresholds(
    numeric_df: DataFrame, n_rows: int, max_bins: int, seed: int
) -> dict[str, np.ndarray]:
    """Compute each column's thresholds for ``max_bins`` equal-frequency bins, or for one bin per distinct value."""
    if not numeric_df.columns:
        return {}
    spark = numeric_df.sparkSession
    fraction = min(max(max_bins**2, _MIN_SAMPLE_ROWS) / n_rows, 1.0)
    if fraction < 1:
        # With the same seed, DataFrame.sample would select different rows than MLlib and produce a different tree.
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = numeric_df._jdf.javaRDD().sample(False, fraction, sample_seed)
        numeric_df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, numeric_df._jdf.schema()),
            spark,
        )
    sample = numeric_df.toArrow()
    thresholds = {
        name: _cut_points(sample[name].to_numpy(), fraction * n_rows, max_bins)
        for name in sample.column_names
    }
    # Midpoints of adjacent doubles may be duplicates, and midpoints of very large values overflow.
    return {
        name: np.unique(values[values < sys.float_info.max])
        for name, values in thresholds.items()
    }


def _cut_points(sample: np.ndarray, expected_rows: float, max_bins: int) -> np.ndarray:
    """Select thresholds from midpoints of sampled values. The zero count is ``expected_rows`` minus the non-zeros."""
    values, counts = np.unique(sample[sample != 0].astype(float), return_counts=True)
    n_zeros = expected_rows - counts.sum()
    if n_zeros > 100 * sys.float_info.epsilon * counts.sum():
        zero_idx = np.searchsorted(values, 0.0)
        values = np.insert(values, zero_idx, 0.0)
        counts = np.insert(counts.astype(float), zero_idx, n_zeros)
    with np.errstate(over="ignore"):
        midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    cumulative_counts = np.cumsum(counts).tolist()
    thresholds = []
    target_count = stride = expected_rows / max_bins
    for midpoint, current_count, next_count in zip(
        midpoints.tolist(), cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
            target_count += stride
    return np.array(thresholds)


def _tree_levels_to(
    node_ids: Sequence[int], cuts: Mapping[int, _BinSplit]
) -> list[TreeLevel]:
    """Build per-level routing tables that map a row from the root to its node's index in ``node_ids``.

    The nodes must be on the same level. Rows that reach none of them get the sentinel index ``len(node_ids)``.
    """
    if ROOT in node_ids:
        return []
    indices = {node_id: idx for idx, node_id in enumerate(node_ids)}
    parents = sorted({child // 2 for child in node_ids})
    level = TreeLevel(
        np.zeros(len(parents) + 1, np.intp),
        np.full((len(parents) + 1, MAX_CODES), len(node_ids), np.intp),
    )
    for idx, parent in enumerate(parents):
        split = cuts[parent]
        child_indices = [
            indices.get(child, len(node_ids)) for child in children(parent)
        ]
        level.slots[idx] = split.slot
        level.targets[idx, : len(split.goes_left)] = np.where(
            split.goes_left, *child_indices
        )
    return [*_tree_levels_to(parents, cuts), level]


def _gini(counts: np.ndarray) -> np.ndarray:
    proportions = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    return np.subtract.reduce(proportions * proportions, axis=-1, initial=1.0)


def _best_split(
    histograms: Sequence[np.ndarray], is_numeric: Sequence[bool], max_bins: int
) -> _BinSplit | None:
    """Return the split with the highest impurity gain (the first on ties), or None if no gain is positive."""
    best_split = None
    class_counts = histograms[0].sum(axis=0)
    n_rows = class_counts.sum()
    impurity = _gini(class_counts)
    for feature_idx, histogram in enumerate(histograms):
        left_masks = _candidate_left_masks(histogram, is_numeric[feature_idx], max_bins)
        left = left_masks @ histogram
        n_left = left.sum(axis=1)
        gains = (
            impurity
            - n_left / n_rows * _gini(left)
            - (n_rows - n_left) / n_rows * _gini(class_counts - left)
        )
        gains[(n_left == 0) | (n_left == n_rows)] = 0.0
        if gains.max(initial=0.0) > (best_split.gain if best_split else 0.0):
            best_idx = gains.argmax()
            best_split = _BinSplit(
                float(gains[best_idx]),
                feature_idx,
                left_masks[best_idx].copy(),
                left[best_idx].copy(),
            )
    return best_split


def _candidate_left_masks(
    histogram: np.ndarray, is_numeric: bool, max_bins: int
) -> np.ndarray:
    """Return a boolean mask of the left child's bins for each candidate split of a feature.

    In multiclass problems, all subsets of a low-cardinality categorical feature are enumerated. Otherwise the
    categories are sorted first and split as an ordered feature.
    """
    n_bins, n_classes = histogram.shape
    ranks = np.arange(n_bins)
    if not is_numeric:
        if n_classes > 2 and 2 ** (n_bins - 1) <= max_bins // 2 + 1:
            return (np.arange(1, 2 ** (n_bins - 1))[:, None] >> ranks & 1).astype(bool)
        sort_key = _gini(histogram) if n_classes > 2 else histogram[:, -1]
        ranks = (
            np.where(histogram.any(axis=1), sort_key, np.inf)
            .argsort(kind="stable")
            .argsort()
        )
    return ranks <= np.arange(n_bins - 1)[:, None]


def _to_mllib_model(
    spark: SparkSession,
    limits: DecisionTreeClassifier,
    counts: Mapping[int, np.ndarray],
    cuts: Mapping[int, _BinSplit],
    thresholds: Sequence[np.ndarray | None],
) -> DecisionTreeClassificationModel:
    """Convert the tree to an MLlib model. PySpark can only construct the nodes through the JVM.

    A split is pruned if all leaves below it predict the same class.
    """
    spark_pkg = spark._jvm.org.apache.spark
    gini_calculator = spark_pkg.mllib.tree.impurity.GiniCalculator
    leaf_node = spark_pkg.ml.tree.LeafNode
    internal_node = spark_pkg.ml.tree.InternalNode
    continuous_split = spark_pkg.ml.tree.ContinuousSplit
    categorical_split = spark_pkg.ml.tree.CategoricalSplit

    def to_java_doubles(values: np.ndarray):
        return _py2java(spark.sparkContext, Vectors.dense(values)).toArray()

    def get_leaf_predictions(node_id: int) -> set[float]:
        if node_id not in cuts:
            return {float(counts[node_id].argmax())}
        return set.union(*map(get_leaf_predictions, children(node_id)))

    def build_node(node_id: int):
        node_counts = counts[node_id]
        predictions = get_leaf_predictions(node_id)
        impurity = float(_gini(node_counts))
        stats = gini_calculator(to_java_doubles(node_counts), int(node_counts.sum()))
        if len(predictions) == 1:
            return leaf_node(*predictions, impurity, stats)
        gain, feature_idx, left_mask, _ = cuts[node_id]
        if thresholds[feature_idx] is None:
            split = categorical_split(
                feature_idx, to_java_doubles(np.flatnonzero(left_mask)), len(left_mask)
            )
        else:
            split = continuous_split(
                feature_idx, float(thresholds[feature_idx][left_mask.sum() - 1])
            )
        return internal_node(
            float(node_counts.argmax()),
            impurity,
            gain,
            *map(build_node, children(node_id)),
            split,
            stats,
        )

    java_model = spark_pkg.ml.classification.DecisionTreeClassificationModel(
        limits.uid, build_node(ROOT), len(thresholds), len(counts[ROOT])
    )
    return DecisionTreeClassificationModel(java_model).copy(limits.extractParamMap())
