"""Check each deterministic job against its reference SQL on sample, edge-case and empty datasets."""

import pytest

from coppice.plans import (
    features,
    features_sql,
    predictions,
    predictions_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    run_log,
    run_log_sql,
    sizing,
    sizing_sql,
    trees,
    trees_sql,
    upkeep,
    upkeep_sql,
)
from coppice.streaming import connections, final_tables_sql, sweeps, viewing
from tests.compare import assert_matches_sql, executed_plans

JOBS_AND_SQL = [
    (preparation.clean_viewing_history, preparation_sql.CLEAN_VIEWING_HISTORY),
    (preparation.clean_connection_records, preparation_sql.CLEAN_CONNECTION_RECORDS),
    (preparation.cast_viewing_feed, preparation_sql.CAST_VIEWING_FEED),
    (preparation.union_viewing_sources, preparation_sql.UNION_VIEWING_SOURCES),
    (preparation.viewing_growth_by_plan, preparation_sql.VIEWING_GROWTH_BY_PLAN),
    (preparation.strict_assembly_rejects, preparation_sql.STRICT_ASSEMBLY_REJECTS),
    (quality.audit_csv_files, quality_sql.AUDIT_CSV_FILES),
    (quality.missing_value_report, quality_sql.MISSING_VALUE_REPORT),
    (quality.top_unparsable_texts, quality_sql.TOP_UNPARSABLE_TEXTS),
    (quality.active_flag_spellings, quality_sql.ACTIVE_FLAG_SPELLINGS),
    (quality.zero_fill_effect, quality_sql.ZERO_FILL_EFFECT),
    (quality.check_fit_readiness, quality_sql.CHECK_FIT_READINESS),
    (quality.viewing_feature_drift, quality_sql.VIEWING_FEATURE_DRIFT),
    (sizing.replicate_viewing_history, sizing_sql.REPLICATE_VIEWING_HISTORY),
    (sizing.replicate_connection_records, sizing_sql.REPLICATE_CONNECTION_RECORDS),
    (sizing.connection_base_rows, sizing_sql.CONNECTION_BASE_ROWS),
    (sizing.base_rows_coverage, sizing_sql.BASE_ROWS_COVERAGE),
    (features.viewing_category_vocabulary, features_sql.VIEWING_CATEGORY_VOCABULARY),
    (features.connection_label_classes, features_sql.CONNECTION_LABEL_CLASSES),
    (features.encode_viewing_feed, features_sql.ENCODE_VIEWING_FEED),
    (features.unseen_connection_values, features_sql.UNSEEN_CONNECTION_VALUES),
    (features.assemble_viewing_features, features_sql.ASSEMBLE_VIEWING_FEATURES),
    (features.assemble_connection_features, features_sql.ASSEMBLE_CONNECTION_FEATURES),
    (features.assemble_viewing_lenient, features_sql.ASSEMBLE_VIEWING_LENIENT),
    (upkeep.merge_viewing_feed, upkeep_sql.MERGE_VIEWING_FEED),
    (upkeep.refresh_connection_vocabulary, upkeep_sql.REFRESH_CONNECTION_VOCABULARY),
    (trees.best_connection_splits, trees_sql.BEST_CONNECTION_SPLITS),
    (trees.plan_counts_by_category, trees_sql.PLAN_COUNTS_BY_CATEGORY),
    (
        predictions.accuracy_floor_and_ceiling,
        predictions_sql.ACCURACY_FLOOR_AND_CEILING,
    ),
    (
        predictions.category_baseline_accuracy,
        predictions_sql.CATEGORY_BASELINE_ACCURACY,
    ),
    (run_log.run_throughput, run_log_sql.RUN_THROUGHPUT),
    (run_log.normalize_runs_to_first, run_log_sql.NORMALIZE_RUNS_TO_FIRST),
    (run_log.sweep_scaling_fit, run_log_sql.SWEEP_SCALING_FIT),
    (run_log.speedup_by_cores, run_log_sql.SPEEDUP_BY_CORES),
    (run_log.launch_partition_load, run_log_sql.LAUNCH_PARTITION_LOAD),
    (run_log.unfinished_sweeps, run_log_sql.UNFINISHED_SWEEPS),
    (run_log.slow_fit_runs, run_log_sql.SLOW_FIT_RUNS),
    (run_log.forecast_fit_seconds, run_log_sql.FORECAST_FIT_SECONDS),
    (viewing.stream_clean_viewing_feed, final_tables_sql.STREAM_CLEAN_VIEWING_FEED),
    (
        connections.stream_connection_vocabulary,
        final_tables_sql.STREAM_CONNECTION_VOCABULARY,
    ),
    (
        connections.stream_connection_feed_health,
        final_tables_sql.STREAM_CONNECTION_FEED_HEALTH,
    ),
    (sweeps.stream_sweep_progress, final_tables_sql.STREAM_SWEEP_PROGRESS),
]

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "InPandas",
    "InArrow",
)

# These streams pass only their key column to Python, to reduce large bursts of duplicates.
DEDUPLICATING_STREAMS = (
    connections.stream_connection_vocabulary,
    connections.stream_connection_feed_health,
    sweeps.stream_sweep_progress,
)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "sql"), JOBS_AND_SQL, ids=[job.__name__ for job, _ in JOBS_AND_SQL]
)
def test_job_matches_reference_sql(spark, request, job, sql, tables):
    data_dir = request.getfixturevalue(tables)
    with executed_plans(spark) as plans:
        assert_matches_sql(job(spark, data_dir), data_dir, sql)
    assert plans and [name for name in SLOW_OPERATORS if name in "".join(plans)] == []
    assert job in DEDUPLICATING_STREAMS or "Python" not in "".join(plans)
