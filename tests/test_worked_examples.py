"""Test reports against hand-computed results on synthetic data with ties, null groups, duplicates and infinities."""

import math
from datetime import date, datetime

import pytest

from coppice.plans import features, predictions, preparation, quality, run_log, trees
from tests.compare import assert_same_rows
from tests.made_up import write_sparse_tables


def records(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def at(hour, day=1):
    return datetime(2025, 7, day, hour)


TABLES = {
    "viewing_history": records(
        "session_id subscription_plan age device_type is_active",
        (1, "Max", "10", "tv", " Y "),
        (1, "Max", "10", "tv", " Y "),
        (2, "Max", "40", None, "1.0"),
        (3, "Max", "n/a", "unknown", "no"),
        (4, "Max", "nan", "tv", None),
        (5, "Max", "-inf", "tv", "yes\x7f"),
        (6, None, None, "unknown", "no"),
        (7, "Lite", "-0", "tv", ""),
    ),
    "viewing_feed": records(
        "session_id subscription_plan age device_type received_at",
        (1, "Max", "5", "tv", at(0)),
        (8, "max", "inf", "watch", at(23)),
        (9, None, "0", None, at(0, day=2)),
    ),
    "connection_records": records(
        "service duration label",
        ("web", "1", "benign"),
        ("web", "1.0", "Flood"),
        ("mail", "x", None),
        ("mail", "0", None),
        (None, "x", None),
        ("unknown", " ", "benign"),
        ("dns", "y", "Flood"),
    ),
    "connection_feed": records(
        "message_id service label",
        (5, "Web", "worm"),
        (5, "Web", "worm"),
        (3, "Web", "benign"),
        (7, "web", "Flood"),
        (8, None, None),
    ),
    "launch_settings": records(
        "launch_id detected_cores fallback_cores tasks_per_core min_partitions",
        (1, 2, 9, None, None),
        (2, 0, 8, 1, 80),
        (3, None, None, 3, 5),
        (4, -1, 0, None, None),
    ),
    "fit_runs": records(
        "run_id sweep_id launch_id started_at multiplier n_rows fit_seconds",
        (2, 1, 1, at(1), 1, 100, 3.0),
        (1, 1, 1, at(1), 4, 400, 6.0),
        (1, 1, 1, at(1), 4, 400, 6.0),
        (3, 1, 1, at(2), 2, 200, math.inf),
        (4, 2, 2, at(3), 4, 400, 1.0),
        (5, 2, 2, at(0), 0, None, None),
        (6, 2, 2, at(4), 4, 400, 1.0),
        (7, 2, 2, at(5), 4, 400, 3.0),
        (8, 2, 2, at(6), 4, 800, 5.0),
        (9, 3, 4, at(0), 3, 7, -1.0),
        (10, 3, None, at(1), 1, 7, math.nan),
    ),
}

# Test cases as (job, filter condition applied to its output, expected rows).
EXAMPLES = [
    (
        preparation.union_viewing_sources,
        "session_id = 1",
        [
            (
                "viewing_history",
                1,
                None,
                "Max",
                None,
                None,
                "10",
                None,
                "tv",
                None,
                None,
                None,
                None,
                " Y ",
            )
        ]
        * 2
        + [
            (
                "viewing_feed",
                1,
                None,
                "Max",
                None,
                None,
                "5",
                None,
                "tv",
                None,
                None,
                None,
                None,
                None,
            )
        ],
    ),
    (
        preparation.viewing_growth_by_plan,
        "true",
        [
            (False, "Max", 6, 7, 7 / 6),
            (False, "max", 0, 1, math.nan),
            (False, "Lite", 1, 1, 1.0),
        ]
        + [(False, None, 1, 2, 2.0), (True, None, 8, 11, 1.375)],
    ),
    (
        quality.missing_value_report,
        "column_name IN ('age', 'is_active', 'device_type', 'label')",
        [
            ("viewing_history", "age", 8, 1, 1, 1, 1, 3, 1),
            ("viewing_history", "is_active", 8, 1, 3, 0, 0, 4, 2),
            ("viewing_history", "device_type", 8, 1, 0, 0, 0, 1, 2),
            ("connection_records", "label", 7, 3, 0, 0, 0, 0, 0),
        ],
    ),
    (
        quality.top_unparsable_texts,
        "true",
        [
            ("connection_records", "duration", *row)
            for row in ((1, "x", 2), (2, " ", 1), (3, "y", 1))
        ]
        + [("viewing_history", "age", 1, "n/a", 1)],
    ),
    (
        quality.active_flag_spellings,
        "true",
        [(" Y ", True, 1.0, 2), ("no", False, 0.0, 2)]
        + [(text, None, 0.0, 1) for text in ("1.0", None, "yes\x7f", "")],
    ),
    (
        quality.zero_fill_effect,
        "column_name = 'age'",
        [
            ("Max", "age", 3, 2, 20.0, 12.0, 10.0, 10.0),
            (None, "age", 0, 1, None, 0.0, None, 0.0),
        ]
        + [("Lite", "age", 1, 0, 0.0, 0.0, 0.0, 0.0)],
    ),
    (
        quality.check_fit_readiness,
        "feature IN ('age', 'device_type')",
        [
            ("viewing_history", "age", None, 8, 1, False),
            ("viewing_history", "device_type", 3, 8, 0, True),
        ]
        + [
            ("viewing_feed", "age", None, 3, 1, False),
            ("viewing_feed", "device_type", 4, 3, 0, False),
        ],
    ),
    (
        quality.viewing_feature_drift,
        "feature IN ('age', 'device_type')",
        [(date(2025, 7, 1), "age", 2, 0.625), (date(2025, 7, 1), "device_type", 2, 0.5)]
        + [
            (date(2025, 7, 2), "age", 1, 0.375),
            (date(2025, 7, 2), "device_type", 1, 0.625),
        ],
    ),
    (
        features.connection_label_classes,
        "true",
        [(0, "Flood", 2, 2 / 7), (1, "benign", 2, 2 / 7), (2, None, 3, 3 / 7)],
    ),
    (
        features.unseen_connection_values,
        "true",
        [("service", "Web", 4, 2, 3), ("label", "worm", 2, 1, 5)],
    ),
    (
        trees.plan_counts_by_category,
        "column_name = 'device_type'",
        [
            ("device_type", "tv", "Max", 4, 0.8, 16 / 15),
            ("device_type", "tv", "Lite", 1, 0.2, 1.6),
        ]
        + [
            ("device_type", "unknown", "Max", 2, 2 / 3, 8 / 9),
            ("device_type", "unknown", None, 1, 1 / 3, 8 / 3),
        ],
    ),
    (
        predictions.accuracy_floor_and_ceiling,
        "n_rows = 7",
        [("connection_records", 7, 4, 2, 3 / 7, 5 / 7)],
    ),
    (
        predictions.category_baseline_accuracy,
        "column_name IN ('service', 'land')",
        [("service", 7, 4, 5 / 7, 0.5), ("land", 7, 4, 3 / 7, 0.5)],
    ),
    (
        run_log.normalize_runs_to_first,
        "run_id <= 5",
        [
            (1, 1, 1, 0.1, 1.0, 1.0),
            (2, 1, 2, 0.025, 0.25, 0.5),
            (3, 1, 3, 0.05, 0.5, None),
        ]
        + [(5, 2, 1, 0.0, None, None), (4, 2, 2, 0.1, None, None)],
    ),
    (
        run_log.sweep_scaling_fit,
        "true",
        [(1, 2, 2.0, 40.0, 0.5), (2, 4, None, None, None), (3, 0, None, None, None)],
    ),
    (
        run_log.speedup_by_cores,
        "true",
        [(1, 2, 1, 3.0, 1.0, 1.0), (4, 2, 1, 6.0, 1.0, 1.0), (4, 8, 4, 2.0, 3.0, 0.75)],
    ),
    (
        run_log.launch_partition_load,
        "true",
        [
            (1, 2, 4, 3, 400, 100.0),
            (2, 8, 80, 5, 800, 10.0),
            (3, 4, 12, 0, None, None),
            (4, 0, 0, 1, 7, None),
        ],
    ),
    (
        run_log.unfinished_sweeps,
        "multiplier <= 4",
        [(1, 2, 1), (2, 1, 0), (2, 2, 0), (3, 1, 1), (3, 2, 0), (3, 4, 0)],
    ),
    (run_log.slow_fit_runs, "true", [(8, 2, 2, 4, 5.0, 2.0, 2.5)]),
    (
        run_log.forecast_fit_seconds,
        "true",
        [(1, 2, 0.1, 2.0, 40.0, 4002.0), (2, 1, 0.1, None, None, None)],
    ),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_sparse_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize(
    ("job", "condition", "wanted"), EXAMPLES, ids=[job.__name__ for job, *_ in EXAMPLES]
)
def test_job_returns_expected_rows(spark, data_dir, job, condition, wanted):
    assert_same_rows(job(spark, data_dir).filter(condition).collect(), wanted)
