"""Exact split search: every threshold and every individual category value is evaluated, without sampling.

Rows are first counted per feature value and class. The Gini impurity of a child needs only its row count and the sum
of its squared class counts, and running totals give both at every threshold. No task holds all values of a feature,
and no row holds a vector of class counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    lit,
    min_by,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
)

from coppice.functions.parsing import clean_number
from coppice.operators.ordering import (
    RANGE_COLUMN,
    assign_ranges,
    running_totals_over_ranges,
)
from coppice.operators.scoring import route_to_leaf
from coppice.operators.shaping import report_table, stack_columns
from coppice.operators.training import UntrainableError
from coppice.operators.tree import ROOT, Node, Split, Tree, children, depth_of
from coppice.specs import FeatureSpec
from coppice.workspace import cached

# Splits whose impurities are within this tolerance are tied, so floating-point error never decides the best split.
TIE_TOLERANCE = 1e-12

# A node is split only if the impurity decrease exceeds this value.
MIN_GAIN = 1e-9

# Key columns for a feature within a node, and for a candidate split (either a threshold or a category value).
_FEATURE = ("_node", "slot")
_CANDIDATE = ("threshold", "category_value")

# The product of two counts overflows a long at about three billion rows. Decimals keep it exact.
_COUNT = "decimal(18, 0)"


def best_thresholds(raw_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Clean each numeric column and find the threshold that minimizes Gini impurity.

    Returns ``feature``, ``threshold``, ``n_left``, ``n_right`` and ``split_gini``. Ties go to the smallest threshold.
    The results are null for a column with fewer than two distinct values.
    """
    long_df = stack_columns(
        raw_df.withColumn("_class", col(spec.label)), spec.numbers, keep=["_class"]
    ).withColumns(
        {
            "_node": lit(ROOT),
            "threshold": clean_number(col("value")),
            "category_value": lit(None).cast("string"),
        }
    )
    features_df = report_table(
        raw_df.sparkSession, enumerate(spec.numbers), "slot int, feature string"
    )
    best_df = features_df.join(
        _best_splits(_count_cells(long_df), per="slot"), "slot", "left"
    )
    return best_df.select("feature", "threshold", "n_left", "n_right", "split_gini")


def grow_exact_tree(df: DataFrame, spec: FeatureSpec, max_depth: int = 5) -> Tree:
    """Grow a greedy Gini tree on cleaned rows. The result is independent of row order and partitioning.

    Ties go to the lowest feature slot, then to the smallest value. The input is scanned once per level, so cache it if
    it is expensive to compute. Only the best splits and a few aggregates per node are collected to the driver,
    regardless of the number of classes.
    """
    splits, frontier = {}, [ROOT]
    for _ in range(max_depth):
        with cached(
            _count_cells(_cells_in_nodes(df, spec, splits, frontier))
        ) as counts_df:
            best_splits = _best_splits(counts_df, per="_node").collect()
        frontier = []
        for best in best_splits:
            if best.node_gini - best.lowest_gini > MIN_GAIN:
                left_values = (
                    None if best.category_value is None else [best.category_value]
                )
                splits[best["_node"]] = Split(
                    spec.features[best.slot], best.threshold, left_values
                )
                frontier += [
                    child
                    for child, is_pure in zip(children(best["_node"]), best.pure_sides)
                    if not is_pure
                ]
        if not frontier:
            break
    return _build_tree_from_splits(df, spec, splits)


def _build_tree_from_splits(
    df: DataFrame, spec: FeatureSpec, splits: Mapping[int, Split]
) -> Tree:
    """Build a tree from its splits. Classes are sorted by code point with null last, which breaks prediction ties."""
    label, n = col(spec.label), col("_n")
    path_ids = array(
        *(
            shiftright("_leaf", shift)
            for shift in range(depth_of(max(splits, default=ROOT)) + 2)
        )
    )
    per_leaf_df = df.groupBy(route_to_leaf(splits).alias("_leaf"), label).agg(
        F.count("*").alias("_n")
    )
    per_node_df = per_leaf_df.withColumn("_node", explode(path_ids)).filter(
        col("_node") >= ROOT
    )
    with cached(
        per_node_df.groupBy("_node", label).agg(F.sum(n).alias("_n"))
    ) as counts_df:
        majority_class = min_by(label, struct(-n, label.isNull(), label)).alias(
            "largest"
        )
        node_stats = (
            counts_df.groupBy("_node")
            .agg(F.sum(n), F.sum(_squared(n)), majority_class)
            .collect()
        )
        if not node_stats:
            raise UntrainableError("there are no rows")
        classes = [*sorted({node.largest for node in node_stats} - {None}), None]
        class_counts = counts_df.filter(
            label.isNull() | label.isin(classes[:-1])
        ).collect()

    count_by_node_class = {
        (node_id, name): n_rows for node_id, name, n_rows in class_counts
    }
    nodes = {}
    for node_id, n_rows, sum_squares, _ in sorted(node_stats):
        counts = [count_by_node_class.get((node_id, name), 0) for name in classes]
        other_stats = n_rows - sum(counts), int(sum_squares) - sum(
            count**2 for count in counts
        )
        nodes[node_id] = Node(counts, splits.get(node_id), *other_stats)
    return Tree(spec, classes, nodes)


def _count_cells(long_df: DataFrame) -> DataFrame:
    return long_df.groupBy(*_FEATURE, *_CANDIDATE, "_class").agg(
        F.count("*").alias("n")
    )


def _cells_in_nodes(
    df: DataFrame, spec: FeatureSpec, splits: Mapping[int, Split], nodes: Sequence[int]
) -> DataFrame:
    """Unpivot the rows routed to ``nodes`` into one row per feature, with ``_node`` and ``_class`` columns."""
    routed_df = df.select(
        route_to_leaf(splits).alias("_node"),
        col(spec.label).alias("_class"),
        array(*spec.categories).cast("array<string>").alias("_texts"),
        *spec.numeric_features,
    ).filter(col("_node").isin(nodes))
    thresholds = [lit(None).cast("double")] * len(spec.categories) + list(
        spec.numeric_features
    )
    long_df = stack_columns(routed_df, thresholds, keep=["_node", "_class", "_texts"])
    return long_df.withColumns(
        {"threshold": col("value"), "category_value": get("_texts", "slot")}
    )


def _best_splits(counts_df: DataFrame, per: str) -> DataFrame:
    """Return the best split ``per`` node or slot, with the group's minimum impurity as ``lowest_gini``."""
    gini = col("split_gini")
    # Prune to candidates that improve on all earlier ones in their range and tie with the range's minimum. No other
    # can be selected, and only a few remain per range even when every threshold is equally good.
    range_window = Window.partitionBy(RANGE_COLUMN, *_FEATURE).orderBy(*_CANDIDATE)
    is_new_min = gini < F.min(gini).over(
        range_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    range_min = F.min(gini).over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_eligible = coalesce(is_new_min, lit(True)) & (gini <= range_min + TIE_TOLERANCE)
    group_window = Window.partitionBy(per)
    return (
        score_candidates(counts_df)
        .withColumn("can_win", is_eligible)
        .filter("can_win")
        .withColumn("lowest_gini", F.min(gini).over(group_window))
        .filter(gini <= col("lowest_gini") + TIE_TOLERANCE)
        .withColumn(
            "place", row_number().over(group_window.orderBy("slot", *_CANDIDATE))
        )
        .filter(col("place") == 1)
    )


def score_candidates(counts_df: DataFrame) -> DataFrame:
    """Compute each split's impurity from row counts ``n`` per node, slot, candidate and class; null if a side is empty.

    With ``L`` of a class's ``T`` rows on the left, the sum of squared counts is ``sum(L * L)`` on the left and
    ``sum(T * T) - 2 * sum(L * T) + sum(L * L)`` on the right. Each value adds a known increment to each of these sums.
    """
    ranged_df, n_ranges = assign_ranges(counts_df, [*_FEATURE, *_CANDIDATE])
    is_numeric = isnotnull("threshold")

    n, running_n, total = (
        col(name).cast(_COUNT) for name in ("n", "n_so_far", "n_total")
    )
    deltas_df = (
        running_totals_over_ranges(
            ranged_df, n_ranges, [*_FEATURE, "_class"], _CANDIDATE, ["n"]
        )
        .groupBy(RANGE_COLUMN, *_FEATURE, *_CANDIDATE)
        .agg(
            F.sum("n").alias("n"),
            F.sum(
                n
                * when(is_numeric, running_n + running_n - n).otherwise(n).cast(_COUNT)
            ).alias("squares"),
            F.sum(n * total).alias("products"),
        )
    )

    # A numeric split sends all values up to the threshold left; a categorical split sends only the matching value.
    n_left, left_squares, products = (
        when(is_numeric, col(f"{name}_so_far")).otherwise(col(name))
        for name in ("n", "squares", "products")
    )
    n_rows = col("n_total")
    total_squares = col("products_total")
    n_right = n_rows - n_left
    right_squares = total_squares - products - products + left_squares
    purity = left_squares.cast("double") / n_left + try_divide(
        right_squares.cast("double"), n_right
    )
    return running_totals_over_ranges(
        deltas_df, n_ranges, _FEATURE, _CANDIDATE, ["n", "squares", "products"]
    ).select(
        RANGE_COLUMN,
        *_FEATURE,
        *_CANDIDATE,
        n_left.alias("n_left"),
        n_right.alias("n_right"),
        (1 - purity / n_rows).alias("split_gini"),
        (1 - total_squares.cast("double") / n_rows / n_rows).alias("node_gini"),
        array(
            left_squares == _squared(n_left), right_squares == _squared(n_right)
        ).alias("pure_sides"),
    )


def _squared(count: Column) -> Column:
    return count.cast(_COUNT) * count.cast(_COUNT)
