import math
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from coppice.operators import volume
from coppice.operators.shaping import report_table
from coppice.plans import sizing, sizing_sql
from coppice.sources.stored_table import VersionedTable, scan_by_file
from coppice.sources.tables import read_table
from coppice.specs import Parallelism
from tests.compare import assert_matches_sql, assert_same_rows, physical_plan


def partition_sizes(df):
    return list(
        Counter(row[0] for row in df.select(spark_partition_id()).collect()).values()
    )


@pytest.mark.parametrize("copies", [0, 1, 32, 1024, 1025, 5000])
def test_replicate_repeats_every_row(spark, copies):
    df = report_table(spark, [("a",), ("a",), (None,)], "value string")
    replicated_df = volume.replicate(df, copies)
    assert replicated_df.schema == df.schema
    assert Counter(row.value for row in replicated_df.collect()) == Counter(
        {"a": 2 * copies, None: copies}
    )


def test_replicate_matches_repeated_self_union_with_single_scan(spark, small_dir):
    union_df = launches_df = read_table(spark, small_dir, "launch_settings")
    for _ in range(5):
        union_df = union_df.union(union_df)
    replicated_df = volume.replicate(launches_df, 32)
    plan = physical_plan(replicated_df)
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        0,
        0,
    )
    assert_same_rows(replicated_df.collect(), union_df.collect())


@pytest.mark.parametrize("n_rows", [3, 2003])
def test_replicate_balanced_avoids_partition_skew_for_small_inputs(spark, n_rows):
    df = spark.range(n_rows, numPartitions=2)
    sizes = partition_sizes(
        volume.replicate_balanced(
            df, n_rows, 100, Parallelism(min_partitions=10, cores=1)
        )
    )
    assert (len(sizes), sum(sizes)) == (10, 100 * n_rows)
    assert max(sizes) <= 1.02 * min(sizes)


@pytest.mark.parametrize("cores", [8, 251, 1000])
def test_replication_follows_single_shuffle_for_any_core_count(spark, cores):
    plan = physical_plan(
        volume.replicate_balanced(
            spark.range(50_000), 50_000, 32, Parallelism(cores=cores)
        )
    )
    assert plan.count("Exchange") == 1
    assert plan.rindex("array_repeat") < plan.index("Exchange")


@pytest.mark.parametrize(
    ("n_rows", "wanted"), [(0, 5), (5, 5), (6, 5), (100_000, 1), (100_000, 3000)]
)
def test_take_arbitrary_rows_returns_exact_count_deterministically(
    spark, n_rows, wanted
):
    subset_df = volume.take_arbitrary_rows(
        spark.range(n_rows, numPartitions=7), n_rows, wanted
    )
    assert len(set(subset_df.collect())) == subset_df.count() == min(n_rows, wanted)
    assert sorted(subset_df.collect()) == sorted(subset_df.repartition(3).collect())


def test_nth_smallest_is_exact_across_full_long_range(spark):
    rng = random.Random(1)
    keys = [
        -(2**63),
        2**63 - 1,
        *[5] * 40,
        *range(2**60, 2**60 + 50),
        *(rng.randrange(-9999, 9999) for _ in range(99)),
    ]
    df = report_table(spark, [(key,) for key in [*keys, None]], "key long")
    for n in (1, 2, 70, len(keys) - 20, len(keys), len(keys) + 1):
        assert volume.nth_smallest(df, "key", n) == sorted(keys)[:n][-1]
    assert volume.nth_smallest(df.limit(0), "key", 1) is None


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (sizing.connection_base_rows, sizing_sql.CONNECTION_BASE_ROWS),
        (sizing.base_rows_coverage, sizing_sql.BASE_ROWS_COVERAGE),
    ],
    ids=["rows", "coverage"],
)
def test_base_subset_smaller_than_table_matches_sql(spark, awkward_dir, job, sql):
    assert_matches_sql(
        job(spark, awkward_dir, base_rows=25), awkward_dir, sql.replace("50000", "25")
    )


def test_base_subset_uses_predicate_pushdown(spark, small_dir):
    plan = physical_plan(sizing.connection_base_rows(spark, small_dir, base_rows=25))
    assert "LessThanOrEqual(record_id" in plan
    assert "Exchange" not in plan and "TakeOrdered" not in plan


def test_load_test_table_has_balanced_files_and_is_replaced_on_rerun(
    spark, small_dir, tmp_path
):
    n_rows = read_table(spark, small_dir, "viewing_history").count()
    sizing.replicate_viewing_history(spark, small_dir, str(tmp_path), copies=2)
    sizing.replicate_viewing_history(spark, small_dir, str(tmp_path))
    files = VersionedTable(spark, f"{tmp_path}/copies").read().inputFiles()
    row_counts = [
        pq.read_metadata(Path(uri.removeprefix("file://"))).num_rows for uri in files
    ]
    assert (len(row_counts), sum(row_counts)) == (
        Parallelism().partitions(spark),
        32 * n_rows,
    )
    assert max(row_counts) <= 1.02 * min(row_counts)


def test_large_load_test_table_file_count_is_multiple_of_core_count(
    spark, small_dir, tmp_path, monkeypatch
):
    n_rows = read_table(spark, small_dir, "viewing_history").count()
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sizing, "_ROWS_PER_FILE", math.ceil(32 * n_rows / (2 * cores + 1))
    )
    output = str(tmp_path / "load [50%20] a+b")
    report_df = sizing.replicate_viewing_history(spark, small_dir, output)
    assert_matches_sql(report_df, small_dir, sizing_sql.REPLICATE_VIEWING_HISTORY)
    footers = [pq.read_metadata(path) for path in Path(output).rglob("*.parquet")]
    assert len(footers) == 3 * cores
    assert not any(footer.row_group(0).column(0).is_stats_set for footer in footers)
    rows_per_task = partition_sizes(
        scan_by_file(VersionedTable(spark, f"{output}/copies").read(), cores)
    )
    assert sorted(rows_per_task) == sorted(footer.num_rows for footer in footers)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_rebalancing_preserves_rows_and_balances_partitions(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    history = read_table(spark, data_dir, "viewing_history").collect()
    report = sizing.rebalance_viewing_history(spark, data_dir, str(tmp_path)).collect()
    mean_size = len(history) / 80
    assert sorted(row.partition_no for row in report) == list(range(80))
    assert (
        {row.total_rows for row in report}
        == {sum(row.n_rows for row in report)}
        == {len(history)}
    )
    assert all(
        abs(row.n_rows - mean_size) <= 1 + math.sqrt(mean_size) for row in report
    )
    assert_same_rows(
        VersionedTable(spark, f"{tmp_path}/rebalanced").read().collect(), history
    )
