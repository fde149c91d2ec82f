"""Test that accuracy bounds are exact for any set of classes and keep shuffle volume low."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, when

from coppice.operators.baselines import accuracy_bounds
from coppice.operators.shaping import report_table
from coppice.specs import FeatureSpec
from tests.compare import assert_same_rows, count_shuffled_rows

SPEC = FeatureSpec(
    columns=("kind", "count", "label"), label="label", categories=("kind",)
)

# Synthetic labels: near-identical values, two invalid UTF-8 bytes, and the replacement character they decode to.
EDGE_CASE_LABELS = [None, b"\xfe", b"\xff", "\ufffd".encode(), b"", b"a", b"A", b"a "]


def reference_accuracy_bounds(records):
    counts_by_pattern = defaultdict(Counter)
    for category, number, label in records:
        counts_by_pattern[category, number][label] += 1
    majority_count = max(Counter(label for *_, label in records).values())
    max_correct = sum(
        max(label_counts.values()) for label_counts in counts_by_pattern.values()
    )
    n_conflicting = sum(
        len(label_counts) > 1 for label_counts in counts_by_pattern.values()
    )
    return (
        len(records),
        len(counts_by_pattern),
        n_conflicting,
        majority_count / len(records),
        max_correct / len(records),
    )


def collect_accuracy_bounds(spark, records):
    df = report_table(spark, records, "kind string, count double, label binary")
    return accuracy_bounds(
        df.withColumn("label", col("label").cast("string")), SPEC
    ).collect()


def make_range_df(spark, count_col, label_col):
    columns = (
        lit("a").alias("kind"),
        count_col.cast("double").alias("count"),
        label_col.cast("string").alias("label"),
    )
    return spark.range(10_000, numPartitions=4).select(*columns)


@pytest.mark.parametrize(
    "labels",
    [
        [None],
        [b"a", None],
        EDGE_CASE_LABELS,
        EDGE_CASE_LABELS[::-1],
        [b"%d" % number for number in range(300)],
    ],
    ids=["only null", "two", "odd ones large", "odd ones small", "many"],
)
def test_bounds_match_reference(spark, labels):
    rng = random.Random(3)
    sampled_labels = rng.choices(
        labels, [1 / rank for rank in range(1, len(labels) + 1)], k=600
    )
    numbers = [None, 0.0, -0.0, math.inf, *map(float, range(1, 50))]
    records = [
        (rng.choice([None, "", "a", "A"]), rng.choice(numbers), label)
        for label in sampled_labels
    ]
    records += rng.choices(records, k=600)
    assert_same_rows(
        collect_accuracy_bounds(spark, records), [reference_accuracy_bounds(records)]
    )


def test_categories_with_special_characters_do_not_collide(spark):
    texts = [
        None,
        "",
        ",",
        ":",
        "0:",
        "1",
        "a",
        "a,",
        ",a",
        "1:a",
        "a,1:a",
        "\u00e9",
        "e\u0301",
        "\0",
    ]
    records = [(*values, "x") for values in product(texts, repeat=3)]
    df = report_table(spark, records, "a string, b string, c string, label string")
    spec = FeatureSpec(
        columns=("a", "b", "c", "label"), label="label", categories=("a", "b", "c")
    )
    assert_same_rows(
        accuracy_bounds(df, spec).collect(), [(len(records), len(records), 0, 1.0, 1.0)]
    )


def test_bounds_without_categorical_features(spark):
    df = report_table(
        spark,
        [(0.0, "x"), (-0.0, None), (1.0, "x"), (1.0, "x")],
        "size double, label string",
    )
    spec = FeatureSpec(columns=("size", "label"), label="label")
    assert_same_rows(accuracy_bounds(df, spec).collect(), [(4, 2, 1, 0.75, 0.75)])


def test_bounds_are_nan_for_empty_input(spark):
    assert_same_rows(
        collect_accuracy_bounds(spark, []), [(0, 0, 0, math.nan, math.nan)]
    )


def test_only_rare_class_patterns_are_shuffled_twice(spark):
    row_id = col("id")
    df = make_range_df(spark, row_id, when(row_id < 500, row_id).otherwise(row_id % 3))
    assert 10_000 <= count_shuffled_rows(accuracy_bounds(df, SPEC)) < 11_000


def test_skewed_pattern_is_aggregated_before_shuffle(spark):
    bounds_df = accuracy_bounds(make_range_df(spark, lit(0), col("id") % 10), SPEC)
    assert 0 < count_shuffled_rows(bounds_df) < 100
    assert_same_rows(bounds_df.collect(), [(10_000, 1, 1, 0.1, 0.1)])
