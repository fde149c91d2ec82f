import math
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from coppice.operators.assembly import assemble_lenient, assemble_strict
from coppice.operators.shaping import report_table
from coppice.operators.vocabulary import Encoder, count_values, index_values
from coppice.operators.volume import replicate
from coppice.plans import features
from coppice.sources.stored_table import VersionedTable
from coppice.sources.tables import read_table
from coppice.specs import FeatureSpec
from tests.compare import assert_same_rows, physical_plan

COLUMNS = ["device_type", "subscription_plan"]
INDEX_COLUMNS = [f"{name}_idx" for name in COLUMNS]


def test_indexes_by_frequency_then_code_point_regardless_of_replication(spark):
    values = ["b", "b", "a", "a", "c", "Z", "\U0001f600", "～", None, None, None]
    df = report_table(spark, [(value,) for value in values], "kind string")
    for input_df in (df, replicate(df, 3)):
        indexed = (
            index_values(count_values(input_df, ["kind"])).orderBy("idx").collect()
        )
        assert [(row.idx, row.category_value) for row in indexed] == list(
            enumerate("abZc～\U0001f600")
        )


def test_vocabulary_aggregation_uses_column_indices_instead_of_names(spark):
    class RecordingEncoder(Encoder):
        def __init__(self, vocabulary, columns):
            super().__init__(vocabulary, columns)
            self.plan = physical_plan(
                vocabulary.filter(col("column_name").isin(columns))
            )

    df = report_table(
        spark,
        [("tv", "Max"), ("tv", None), ("phone", "tv")],
        "device string, plan string",
    )
    encoder = RecordingEncoder.learn(df, ["device", "plan"])
    assert encoder.listed == {
        "device": {"tv": 2, "phone": 1},
        "plan": {"Max": 1, "tv": 1},
    }
    map_side_plan = encoder.plan[encoder.plan.index("partial_count") :]
    assert re.findall(r"\[(\w+), \w+#\d+\]", map_side_plan) == ["0", "1"]
    assert " IN " not in map_side_plan


@pytest.mark.parametrize("max_literals", [1000, 3], ids=["literals", "joined"])
def test_encoding_matches_mllib_string_indexer(spark, awkward_dir, max_literals):
    history, feed = (
        read_table(spark, awkward_dir, name)
        for name in ("viewing_history", "viewing_feed")
    )
    encoded_df = Encoder(
        count_values(history, COLUMNS), COLUMNS, max_literals=max_literals
    ).encode(feed)
    mllib_df = (
        StringIndexer(inputCols=COLUMNS, outputCols=INDEX_COLUMNS, handleInvalid="keep")
        .fit(history)
        .transform(feed)
    )
    assert ("Join" in physical_plan(encoded_df)) == (max_literals == 3)
    expected_df = mllib_df.withColumns(
        {name: col(name).cast("int") for name in INDEX_COLUMNS}
    )
    assert_same_rows(encoded_df.collect(), expected_df.collect())


def test_vocabulary_too_large_to_inline_has_contiguous_indices(spark):
    df = spark.range(30_000).select(
        when(col("id") % 3 > 0, F.hex("id")).otherwise("hot").alias("kind")
    )
    encoder = Encoder.learn(df, ["kind"])
    indices = dict(encoder.encode(df).collect())
    assert encoder.spare_index == {"kind": 20_001}
    assert (indices["hot"], sorted(indices.values())) == (0, list(range(20_001)))


def test_missing_values_pass_lenient_assembly_and_fail_strict_assembly(spark):
    spec = FeatureSpec(("x", "kind", "y", "z", "label"), "label", categories=("kind",))
    df = report_table(
        spark,
        [(2, None, math.inf, math.nan)],
        "kind_idx int, x double, y double, z double",
    )
    assert_same_rows(
        df.select(assemble_lenient(spec)).collect(),
        [([2.0, math.nan, math.inf, math.nan],)],
    )
    with pytest.raises(PySparkException, match="gap in x, z"):
        df.select(assemble_strict(spec)).collect()


def test_stored_features_and_vocabulary_share_a_version(spark, small_dir, tmp_path):
    vocab_table, feature_table = (
        VersionedTable(spark, f"{tmp_path}/{name}")
        for name in ("vocabulary", "features")
    )
    vocab_table.replace(
        spark.range(1)
    )  # Simulate a run interrupted between its two writes
    features.assemble_connection_features(spark, small_dir, str(tmp_path))
    assert (vocab_table.versions(), feature_table.versions()) == ([1, 2], [2])
    labels = (
        vocab_table.read()
        .filter("column_name = 'label'")
        .select("idx", "n_rows")
        .collect()
    )
    n_unlabelled = (
        read_table(spark, small_dir, "connection_records")
        .filter("label IS NULL")
        .count()
    )
    assert_same_rows(
        feature_table.read().groupBy("label_idx").count().collect(),
        [*labels, (len(labels), n_unlabelled)],
    )
