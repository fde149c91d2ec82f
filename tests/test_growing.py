"""Compare the packed-row histogram learner with MLlib's decision tree. All data in this module is synthetic."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, length, lit, nullifzero, pmod

from coppice.operators import growing, training
from coppice.operators.bins import bin_numeric_columns, count_bins, pack_rows
from coppice.operators.shaping import report_table
from coppice.specs import FeatureSpec, TreeSettings

SPEC = FeatureSpec(
    ("few", "many", "one", "x", "mostly_zero", "same", "label"),
    "label",
    ("few", "many", "one"),
)


def make_noisy_df(spark, n_rows, n_labels):
    def hash_bucket(salt, n_buckets):
        return pmod(F.hash("id", lit(salt)), lit(n_buckets))

    few = hash_bucket(1, 4)
    many = hash_bucket(2, 20)
    x = hash_bucket(3, 5000) / 100 - 20
    mostly_zero = greatest(hash_bucket(4, 30) - 24, lit(0))
    label = pmod(
        floor(few / 2 + many % 3 + x / 15 + mostly_zero / 3 + hash_bucket(5, 9) / 8),
        lit(n_labels + 1),
    )
    categorical_columns = [column.cast("string") for column in (few, many, lit(0))]
    columns = [
        *categorical_columns,
        x,
        mostly_zero.cast("double"),
        lit(7.0),
        nullifzero(label).cast("string"),
    ]
    return spark.range(n_rows, numPartitions=3).select(*columns).toDF(*SPEC.columns)


@pytest.mark.parametrize(
    ("n_rows", "n_labels", "settings"),
    [
        (30_000, 3, TreeSettings(max_depth=4)),
        (12_000, 1, TreeSettings(max_depth=3, max_bins=64, seed=7, stock_routing=True)),
        (25, 3, TreeSettings(max_depth=3)),
        (25, 3, TreeSettings(max_depth=0)),
    ],
)
def test_packed_row_learner_matches_mllib_without_calling_its_fit(
    spark, monkeypatch, n_rows, n_labels, settings
):
    df = make_noisy_df(spark, n_rows, n_labels)
    with monkeypatch.context() as patch:
        patch.setattr(training, "MAX_BINS", 0)
        expected = training.fit_tree(df, SPEC, settings)
    monkeypatch.setattr(
        DecisionTreeClassifier,
        "fit",
        lambda *_: pytest.fail("made an object of every row"),
    )
    monkeypatch.setattr(growing, "_CELLS_PER_PASS", 800)
    actual = training.fit_tree(df, SPEC, settings)
    assert actual.tree == expected.tree
    assert (
        actual.model.toDebugString.splitlines()[1:]
        == expected.model.toDebugString.splitlines()[1:]
    )
    assert actual.model.featureImportances.toArray() == pytest.approx(
        expected.model.featureImportances.toArray()
    )


def test_value_equal_to_threshold_falls_in_lower_bin(spark):
    df = report_table(spark, zip([-1e308, -0.0, 0.0, 5e-324, 1.5, 1.6]), "x double")
    assert [
        row.x for row in bin_numeric_columns(df, {"x": np.array([0.0, 1.5])}).collect()
    ] == [0, 0, 0, 1, 1, 2]


def test_packed_rows_use_at_most_one_byte_per_column_and_preserve_counts(spark):
    cardinalities = [*[256] * 9, 1, 5, 3]
    codes = [
        pmod(F.hash("id", lit(i)), lit(n)).alias(f"c{i}")
        for i, n in enumerate(cardinalities)
    ]
    df = spark.range(25_000, numPartitions=2).select(*codes)
    packed_df = pack_rows(df, cardinalities)
    assert packed_df.agg(F.sum(length("codes"))).first()[0] <= 25_000 * len(
        cardinalities
    )
    *features, classes = df.toPandas().to_numpy().T
    for bins, histogram in zip(
        features, count_bins(packed_df, cardinalities[:-1], 3, [], 1), strict=True
    ):
        assert histogram.ravel().tolist() == np.bincount(bins * 3 + classes).tolist()
