"""Model-free baselines for a tree's accuracy, and the class statistics that explain its splits.

All functions take cleaned rows and treat a null label as its own class.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    greatest,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from coppice.functions.measures import majority_vote, ratio_or_nan
from coppice.operators.joins import lookup_join
from coppice.operators.shaping import report_table
from coppice.operators.vocabulary import VALUE_KEY, stack_values
from coppice.specs import FeatureSpec
from coppice.workspace import checkpoint

# How many of the largest classes get their own count column. Each one widens every pattern's aggregation buffer.
_LARGE_CLASSES = 4


def accuracy_bounds(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return one row with the majority-class baseline accuracy and the upper bound on any model's accuracy.

    Rows with identical features (a pattern) get the same prediction, so at best each pattern's majority class is
    predicted correctly.
    """
    class_counts = df.groupBy(spec.label).agg(count("*").alias("_rows"))
    large_classes = class_counts.orderBy(desc("_rows"), spec.label).take(_LARGE_CLASSES)
    patterns = _count_patterns(df, spec, [name for name, _ in large_classes])
    majority_count = lit(max((size for _, size in large_classes), default=0))
    return patterns.agg(
        zeroifnull(F.sum("_rows")).alias("n_rows"),
        count("*").alias("n_patterns"),
        count_if(col("_best") < col("_rows")).alias("n_conflicting"),
        F.sum("_best").alias("n_reachable"),
    ).select(
        "n_rows",
        "n_patterns",
        "n_conflicting",
        ratio_or_nan(majority_count, "n_rows").alias("floor_accuracy"),
        ratio_or_nan("n_reachable", "n_rows").alias("ceiling_accuracy"),
    )


def _count_patterns(
    df: DataFrame, spec: FeatureSpec, large_classes: Sequence[str | None]
) -> DataFrame:
    """Count each pattern's rows (``_rows``) and majority-class rows (``_best``). ``large_classes`` only affects cost.

    Grouping by pattern and class, and then by pattern, shuffles all features twice, so it is only done for the small
    classes. The large ones use conditional counts within the grouping by pattern. Both groupings use partial
    aggregation, so skew towards one pattern adds no cost.
    """
    df = df.withColumn("_categories", _composite_key(spec.categories))
    keys = [*spec.numeric_features, "_categories"]
    class_filters = [col(spec.label).eqNullSafe(name) for name in large_classes]
    is_large = reduce(or_, class_filters, lit(False))
    large_df = df.filter(is_large).select(*keys, spec.label, lit(1).alias("_rows"))
    small_df = (
        df.filter(~is_large).groupBy(*keys, spec.label).agg(count("*").alias("_rows"))
    )
    max_count = reduce(greatest, map(count_if, class_filters), F.max("_rows"))
    return (
        large_df.unionByName(small_df)
        .groupBy(*keys)
        .agg(F.sum("_rows").alias("_rows"), max_count.alias("_best"))
    )


def _composite_key(columns: Sequence[str]) -> Column:
    """Concatenate short strings into one key, such as ``2:tv,,5:crime``, which is more compact than separate columns.

    The length prefixes prevent collisions whatever characters the values contain, and distinguish null from empty.
    """
    return concat_ws(
        ",", *(concat_ws(":", octet_length(name), name) for name in columns)
    )


def _count_by_class(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Count rows per categorical value and class. The result is checkpointed because several aggregations reuse it."""
    values = stack_values(df, spec.categories, [spec.label])
    return checkpoint(
        values.groupBy(*VALUE_KEY, spec.label).agg(count("*").alias("n_rows"))
    )


def _class_sizes(counts: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Count rows per class. Every categorical column covers all rows, so summing the counts of one is enough."""
    first_column_counts = counts.filter(col("column_name") == spec.categories[0])
    return first_column_counts.groupBy(spec.label).agg(
        F.sum("n_rows").alias("class_rows")
    )


def class_lift(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute the row count, class ``share`` and ``lift`` over the class prior for each categorical value and class."""
    counts = _count_by_class(df, spec)
    class_counts = _class_sizes(counts, spec)
    value_counts = counts.groupBy(*VALUE_KEY).agg(F.sum("n_rows").alias("value_rows"))
    share = col("n_rows") / col("value_rows")
    class_prior = col("class_rows") / class_counts.agg(F.sum("class_rows")).scalar()
    return lookup_join(
        lookup_join(counts, value_counts, VALUE_KEY), class_counts, [spec.label]
    ).select(
        *VALUE_KEY,
        spec.label,
        "n_rows",
        share.alias("share"),
        (share / class_prior).alias("lift")
    )


def lookup_rule_accuracy(
    train_df: DataFrame, test_df: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Evaluate a one-rule (OneR) baseline per categorical column: predict each value's majority class in training.

    Unseen values fall back to the overall majority class, and test labels absent from training count as null. Returns
    the row count and accuracy of both tables per ``column_name``; accuracy is NaN without rows to train on or to score.
    """
    label = col(spec.label)
    n_rows = col("n_rows")
    is_train = col("in_training")
    train_counts = _count_by_class(train_df, spec)
    class_counts = _class_sizes(train_counts, spec)
    rules = train_counts.groupBy(*VALUE_KEY).agg(
        majority_vote(label, n_rows).alias("rule")
    )
    fallback = class_counts.agg(majority_vote(label, col("class_rows"))).scalar()

    counts = train_counts.withColumn("in_training", lit(True)).unionByName(
        _count_by_class(test_df, spec).withColumn("in_training", lit(False))
    )
    known_label = when(col("class_rows").isNotNull(), label)
    scored = lookup_join(
        lookup_join(counts, rules, VALUE_KEY, "left"),
        class_counts,
        [spec.label],
        "left",
    ).select(
        "column_name",
        is_train,
        n_rows,
        coalesce("rule", fallback).value.eqNullSafe(known_label).alias("right"),
    )

    def count_where(condition):
        return F.sum(when(condition, n_rows).otherwise(0))

    n_train = count_where(is_train)
    n_test = count_where(~is_train)
    correct = col("right")
    column_names_df = report_table(
        train_df.sparkSession,
        [(name,) for name in spec.categories],
        "column_name string",
    )
    return (
        scored.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            n_train.alias("train_rows"),
            n_test.alias("later_rows"),
            ratio_or_nan(count_where(is_train & correct), n_train).alias(
                "train_accuracy"
            ),
            ratio_or_nan(
                count_where(~is_train & correct), when(n_train > 0, n_test)
            ).alias("later_accuracy"),
        )
    )
