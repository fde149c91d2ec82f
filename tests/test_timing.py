"""Tests for the training benchmark jobs. All CSV files in this module contain synthetic data."""

import math

import pytest

from coppice.datasets import CONNECTIONS, VIEWING
from coppice.operators import scaling
from coppice.operators.training import UntrainableError, fit_tree
from coppice.plans import timing
from coppice.sources.stored_table import VersionedTable
from coppice.specs import Parallelism
from tests.brute_force import accuracy, read_clean_rows, fit_greedy_tree
from tests.compare import assert_same_rows
from tests.made_up import (
    CAPTURE_LINE,
    HEADER,
    make_edge_case_tables,
    write_csv_files,
    write_tables,
)

# Monthly spend predicts the subscription plan for 90% of rows.
SESSIONS = [
    f"{'' if i % 10 == 0 else plan},{i % 3},n/a,30,{spend},tv,left,,5,drama,yes"
    for plan, spend in (("Lite", 6), ("Core", 12), ("Max", 19))
    for i in range(30)
]


@pytest.fixture
def fitted_shapes(monkeypatch):
    """Record the input row count and partition count of each `fit_tree` call."""
    shapes = []

    def record_shape_and_fit(df, *args):
        shapes.append((df.count(), df.rdd.getNumPartitions()))
        return fit_tree(df, *args)

    monkeypatch.setattr(timing, "fit_tree", record_shape_and_fit)
    monkeypatch.setattr(scaling, "fit_tree", record_shape_and_fit)
    return shapes


def test_plan_tree_is_trained_and_scored_on_all_32_copies(
    spark, tmp_path, fitted_shapes, caplog
):
    input_dir = write_csv_files(
        tmp_path, [[HEADER, *SESSIONS], ["no,header", *SESSIONS]]
    )
    report = timing.classify_subscription_plans(
        spark, input_dir, parallelism=Parallelism(1, min_partitions=6)
    ).first()
    assert report[:3] == (90, 90 * 32, 32.0)
    assert report.fit_seconds > 0
    assert report.train_accuracy == 0.9
    assert fitted_shapes == [(90 * 32, 6)]
    assert "file-2.csv: header lacks" in caplog.text
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_cached_copies_use_under_eight_bytes_per_row(spark, tmp_path, monkeypatch):
    def get_cached_rdd_sizes():
        return {
            rdd.id(): rdd.memSize() + rdd.diskSize()
            for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    def measure_cache_and_fit(df, *args):
        sizes.append(
            sum(
                size
                for rdd_id, size in get_cached_rdd_sizes().items()
                if rdd_id not in existing_rdds
            )
        )
        return fit_tree(df, *args)

    existing_rdds, sizes = get_cached_rdd_sizes(), []
    monkeypatch.setattr(timing, "fit_tree", measure_cache_and_fit)
    sessions = [
        f"Max,{n / 7},{n / 11},{n / 13},{n / 17},tv,left,,5,drama,yes"
        for n in range(2000)
    ]
    report = timing.classify_subscription_plans(
        spark, write_csv_files(tmp_path, [[HEADER, *sessions]])
    ).first()
    assert report.train_rows == 32 * 2000
    assert 0 < sizes[0] < 8 * report.train_rows


@pytest.mark.parametrize(
    ("job", "lines", "cause"),
    [
        (timing.classify_subscription_plans, [HEADER], "no rows"),
        (
            timing.classify_subscription_plans,
            [HEADER, "Max,1,1,inf"],
            "age is infinite",
        ),
        (
            timing.classify_subscription_plans,
            [HEADER, *(f",,,,,d{n}" for n in range(32))],
            "device_type has 32",
        ),
        (timing.connection_scaling_sweep, ["too,short"], "no rows"),
        (
            timing.connection_scaling_sweep,
            [CAPTURE_LINE, *(f",,s{n}" for n in range(63))],
            "service has 64",
        ),
    ],
)
def test_untrainable_input_fails_job_with_descriptive_error(
    spark, tmp_path, job, lines, cause
):
    with pytest.raises(UntrainableError, match=cause):
        job(spark, write_csv_files(tmp_path, [lines]))


def test_connection_sweep_reports_scaling_relative_to_first_run(
    spark, tmp_path, fitted_shapes
):
    lines = [
        CAPTURE_LINE.replace("300", str(n)).replace("benign", "ab"[n < 200])
        for n in range(500)
    ]
    input_dir = write_csv_files(tmp_path / "in", [lines])
    output = str(tmp_path / "out")
    sweep_df = timing.connection_scaling_sweep(
        spark, input_dir, output, multipliers=(4, 1, 8), base_rows=40
    )
    report = sorted(sweep_df.collect())
    seconds = [run.fit_seconds for run in report]
    expected = [
        (
            run,
            copies,
            500,
            40 * copies,
            0.025 * copies,
            elapsed,
            0.025 * copies / elapsed,
            copies / 4,
            elapsed / seconds[0],
        )
        for run, (copies, elapsed) in enumerate(zip((4, 1, 8), seconds), 1)
    ]
    assert_same_rows(report, expected)
    assert_same_rows(
        VersionedTable(spark, f"{output}/report").read().collect(), expected
    )
    assert fitted_shapes == [
        (40 * copies, Parallelism().partitions(spark)) for copies in (4, 1, 8)
    ]


def test_resumed_viewing_sweep_skips_completed_runs(
    spark, small_dir, tmp_path, stop_at_write, fitted_shapes
):
    def run_sweep():
        return timing.viewing_scaling_sweep(
            spark, small_dir, str(tmp_path), multipliers=(1, 2, 32)
        )

    with stop_at_write(2, after=True):
        run_sweep()
    report = sorted(run_sweep().collect())
    assert sorted(run_sweep().collect()) == report

    rows = read_clean_rows(small_dir, "viewing_history", VIEWING)
    assert (
        [n for n, _ in fitted_shapes]
        == [run.n_rows for run in report]
        == [len(rows) * m for m in (1, 2, 32)]
    )
    reference_accuracy = accuracy(fit_greedy_tree(rows, VIEWING), rows, VIEWING.label)
    for run in report:
        assert run.n_classes == len({None, *(row[VIEWING.label] for row in rows)})
        assert run.rows_per_second == pytest.approx(run.n_rows / run.fit_seconds)
        assert run.time_factor == pytest.approx(run.fit_seconds / report[0].fit_seconds)
        assert run.train_accuracy >= reference_accuracy - 0.05


def test_partition_count_has_little_effect_on_predictions(
    spark, sample_dir, fitted_shapes
):
    rows = read_clean_rows(sample_dir, "connection_records", CONNECTIONS)
    cores = spark.sparkContext.defaultParallelism
    report = timing.partition_count_sweep(spark, sample_dir).collect()
    assert [run[:4] for run in report] == [
        (2, 0, cores, 2 * cores),
        (1, 0, cores, cores),
        (1, 80, cores, 80),
    ]
    assert fitted_shapes == [(len(rows), run.n_partitions) for run in report]
    assert report[0].n_changed == 0
    reference_accuracy = accuracy(
        fit_greedy_tree(rows, CONNECTIONS), rows, CONNECTIONS.label
    )
    for run in report:
        assert run.train_accuracy >= reference_accuracy - 0.05
        assert (
            abs(run.train_accuracy - report[0].train_accuracy)
            <= run.n_changed / run.n_rows + 1e-12
        )


def test_accuracy_is_close_to_reference_tree_for_each_depth_and_bin_limit(
    spark, small_dir
):
    history, feed = (
        read_clean_rows(small_dir, name, VIEWING)
        for name in ("viewing_history", "viewing_feed")
    )
    report = timing.compare_tree_limits(spark, small_dir).collect()
    assert [run[:4] for run in report] == [
        (d, b, len(history), len(feed)) for d in (1, 3, 5, 8) for b in (32, 64)
    ]
    known_plans = {row[VIEWING.label] for row in history}
    for run in report:
        reference_tree = fit_greedy_tree(history, VIEWING, run.max_depth)
        assert run.n_nodes % 2 == 1 and run.n_nodes < 2 ** (run.max_depth + 1)
        assert (
            run.train_accuracy
            >= accuracy(reference_tree, history, VIEWING.label) - 0.05
        )
        assert (
            run.feed_accuracy
            >= accuracy(reference_tree, feed, VIEWING.label, known_plans) - 0.1
        )


def test_accuracy_is_nan_for_empty_feed(spark, tmp_path):
    tables = make_edge_case_tables(trainable=True)
    data_dir = write_tables(
        tmp_path, tables | {"viewing_feed": tables["viewing_feed"].slice(0, 0)}
    )
    run = timing.compare_tree_limits(spark, data_dir, depths=[1], bins=[32]).first()
    assert run.feed_rows == 0 and math.isnan(run.feed_accuracy)
