"""Check that sketch-based jobs stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from coppice.datasets import CONNECTIONS
from coppice.operators import profiling
from coppice.plans import quality, run_log
from coppice.plans.common_sql import RUNS
from tests.brute_force import read_clean_rows
from tests.compare import query

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "empty_dir"]
)


def assert_is_quantile(estimate, quantile, sorted_values):
    n_below = bisect_left(sorted_values, estimate)
    n_at_or_below = bisect_right(sorted_values, estimate)
    assert n_below < n_at_or_below, "the estimate is one of the values"
    assert n_below <= (quantile + 0.005) * len(sorted_values)
    assert n_at_or_below >= (quantile - 0.005) * len(sorted_values)


@parametrize_datasets
def test_cardinality(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = {
        row[:2]: row
        for row in quality.estimate_column_cardinality(spark, data_dir).collect()
    }
    for source in ("viewing_history", "connection_records"):
        for name, values in query(data_dir, f"FROM {source}").to_pydict().items():
            non_null_values, row = [
                value for value in values if value is not None
            ], estimates.pop((source, name))
            assert row.n_present == len(non_null_values)
            assert row.approx_distinct == pytest.approx(
                len(set(non_null_values)), rel=0.05
            )
    assert not estimates


@parametrize_datasets
def test_bin_thresholds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = read_clean_rows(data_dir, "connection_records", CONNECTIONS)
    all_cuts = (
        quality.connection_bin_thresholds(spark, data_dir).orderBy("cut_no").collect()
    )
    for name in CONNECTIONS.numbers:
        cuts, sorted_values = [cut for cut in all_cuts if cut.feature == name], sorted(
            row[name] for row in rows
        )
        assert [(cut.cut_no, cut.n_rows) for cut in cuts] == [
            (cut_no, len(rows)) for cut_no in range(1, 64) if rows
        ]
        assert [cut.threshold for cut in cuts] == sorted(cut.threshold for cut in cuts)
        for cut in cuts:
            assert_is_quantile(cut.threshold, cut.cut_no / 64, sorted_values)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    df = spark.range(1_000_000, numPartitions=20).select(
        col("id").cast("string").alias("x")
    )
    assert profiling.column_cardinality(df).first().approx_distinct == pytest.approx(
        1_000_000, rel=0.05
    )
    for cut in profiling.bin_thresholds(df, ["x"], 64).collect():
        assert_is_quantile(cut.threshold, cut.cut_no / 64, range(1_000_000))


@parametrize_datasets
def test_fit_time_percentiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fit_times = defaultdict(list)
    for run in query(
        data_dir, f"FROM {RUNS} WHERE seconds IS NOT NULL ORDER BY seconds"
    ).to_pylist():
        fit_times[run["launch_id"], run["multiplier"]].append(run["seconds"])
    for row in run_log.fit_time_percentiles(spark, data_dir).collect():
        sorted_times = fit_times.pop((row.launch_id, row.multiplier))
        assert row.n_runs == len(sorted_times)
        for percentile in (50, 90, 99):
            assert_is_quantile(
                row[f"p{percentile}_seconds"], percentile / 100, sorted_times
            )
    assert not fit_times
