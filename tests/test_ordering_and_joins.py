import statistics
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id, when

from coppice.operators.joins import fits_broadcast, lookup_join
from coppice.operators.ordering import (
    number_rows,
    running_totals,
    weighted_mean,
    weighted_median,
)
from coppice.operators.shaping import report_table
from tests.compare import assert_same_rows, physical_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and a quarter have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 4 == 1, row_id % 1000)
    return spark.range(20_000, numPartitions=40).select(
        key.alias("key"), row_id, (row_id % 7).alias("weight")
    )


def test_running_totals_match_window_functions(skewed):
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy(desc("id"))
    expected = skewed.select(
        "id",
        row_number().over(ordered_window),
        F.sum("weight").over(ordered_window),
        F.sum("weight").over(key_window),
        F.min("id").over(key_window),
    )
    actual = number_rows(
        skewed,
        ["key"],
        [desc("id")],
        "place",
        start=1,
        weights=["weight"],
        minima=["id"],
    )
    assert_same_rows(
        actual.select(
            "id", "place", "weight_so_far", "weight_total", "id_min"
        ).collect(),
        expected.collect(),
    )


def test_running_totals_balance_one_large_group_across_partitions(skewed):
    totals_df = running_totals(
        skewed.withColumn("key", lit(1)), ["key"], ["id"], ["weight"]
    )
    partition_sizes = Counter(
        row.task for row in totals_df.withColumn("task", spark_partition_id()).collect()
    ).values()
    assert len(partition_sizes) == 4
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 12), st.integers(-8, 8).map(lambda n: n / 4)),
        min_size=40,
        max_size=120,
    )
)
def test_weighted_median_and_mean_are_exact(spark, points):
    counts_df = report_table(
        spark,
        [(*point, n) for point, n in Counter(points).items()],
        "key int, x double, n long",
    )
    grouped_totals = running_totals(counts_df, ["key"], ["x"], ["n"]).groupBy("key")
    values_by_key = defaultdict(list)
    for key, x in points:
        values_by_key[key].append(x)
    assert_same_rows(
        grouped_totals.agg(
            weighted_median("x", "n"), weighted_mean("x", "n")
        ).collect(),
        [
            (key, float(statistics.median(values)), statistics.fmean(values))
            for key, values in values_by_key.items()
        ],
    )


def test_median_and_mean_do_not_overflow_near_max_double(spark):
    counts_df = report_table(
        spark, [(0, 1.7e308, 2), (0, 1.5e308, 2)], "key int, x double, n long"
    )
    actual = running_totals(counts_df, ["key"], ["x"], ["n"]).agg(
        weighted_median("x", "n"), weighted_mean("x", "n")
    )
    assert_same_rows(actual.collect(), [(1.6e308, 1.6e308)])


@pytest.fixture
def names(spark):
    return report_table(
        spark,
        [(key, f"n{key}") for key in (None, *range(0, 900, 3))],
        "key long, name string",
    )


@pytest.mark.parametrize("max_bytes", [0, 2**20], ids=["salted", "broadcast"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join(skewed, names, how, max_bytes):
    actual = lookup_join(skewed, names, ["key"], how, max_bytes)
    expected = skewed.join(
        names.withColumnRenamed("key", "other"),
        col("key").eqNullSafe(col("other")),
        how,
    )
    assert ("BroadcastHashJoin" in physical_plan(actual)) == (max_bytes > 0)
    assert_same_rows(actual.collect(), expected.drop("other").collect())


def test_hot_key_is_salted_across_partitions_when_lookup_is_too_large_to_broadcast(
    skewed, names
):
    joined_df = lookup_join(skewed, names, ["key"], max_bytes=0).withColumn(
        "task", spark_partition_id()
    )
    rows_per_partition = Counter(
        row.task for row in joined_df.collect() if row.key == 0
    )
    assert len(rows_per_partition) == 4
    assert max(rows_per_partition.values()) < 0.5 * rows_per_partition.total()


def test_broadcast_check_counts_bytes_not_rows(spark):
    assert not fits_broadcast(
        report_table(spark, [("x" * 2000,)], "text string"), max_bytes=1000
    )
    assert fits_broadcast(report_table(spark, [], "text string"), max_bytes=0)


def test_lookup_join_rejects_full_outer_join(skewed, names):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, names, ["key"], "full")


@pytest.mark.parametrize(
    ("max_bytes", "size_bound", "is_measured", "is_broadcast"),
    [(1000, 500, False, True), (1000, 5000, True, True), (10, 5000, True, False)],
)
def test_skips_size_check_only_if_bound_fits_broadcast_limit(
    spark, max_bytes, size_bound, is_measured, is_broadcast
):
    df = spark.range(20)
    lookup_df = spark.range(3)
    agg_calls = []
    df_class = type(lookup_df)
    original_agg = type(lookup_df).agg
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "agg", lambda *args: agg_calls.append(True) or original_agg(*args)
        )
        joined_df = lookup_join(
            df, lookup_df, ["id"], max_bytes=max_bytes, size_bound=size_bound
        )
    assert bool(agg_calls) == is_measured
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
    assert sorted(row.id for row in joined_df.collect()) == [0, 1, 2]
