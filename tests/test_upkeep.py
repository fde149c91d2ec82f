"""Test that incremental updates produce the same tables regardless of feed batching or point of interruption."""

import pytest
from pyspark.sql.functions import day

from coppice.datasets import CONNECTIONS, VIEWING
from coppice.plans import preparation, trees, upkeep, upkeep_sql
from coppice.sources.models import ModelStore
from coppice.sources.stored_table import VersionedTable
from coppice.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows


def test_merge_handles_out_of_order_and_replayed_deliveries(
    spark, awkward_dir, tmp_path, stop_at_write
):
    table = upkeep.ViewingSessionTable(spark, str(tmp_path))
    feed_df = read_table(spark, awkward_dir, "viewing_feed")
    table.start_from(read_table(spark, awkward_dir, "viewing_history"))
    is_recent = day("received_at") == 30
    table.merge(feed_df.filter(is_recent))
    with stop_at_write(1, after=True):
        table.merge(feed_df.filter(~is_recent))
    table.merge(feed_df.filter(~is_recent))
    merged_df = table.sessions.read().select(
        "session_id", "delivery_id", "viewer_id", *VIEWING.columns
    )
    assert_matches_sql(merged_df, awkward_dir, upkeep_sql.MERGE_VIEWING_FEED)

    rerun_df = upkeep.merge_viewing_feed(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_df, awkward_dir, upkeep_sql.MERGE_VIEWING_FEED)
    assert table.sessions.written_at(table.sessions.versions()[-1]).isEmpty()
    assert_same_rows(
        table.quarantine.read().collect(),
        feed_df.filter("session_id IS NULL").collect(),
    )


@pytest.mark.parametrize("after", [False, True])
def test_each_message_is_counted_once_across_overlapping_refreshes(
    spark, awkward_dir, tmp_path, stop_at_write, after
):
    vocabulary = upkeep.ConnectionVocabulary(spark, str(tmp_path))
    vocabulary.start_from(read_table(spark, awkward_dir, "connection_records"))
    with stop_at_write(2, after):
        vocabulary.refresh(
            read_table(spark, awkward_dir, "connection_feed").filter("message_id < 120")
        )
    for _ in range(2):
        report_df = upkeep.refresh_connection_vocabulary(
            spark, awkward_dir, str(tmp_path)
        )
        assert_matches_sql(
            report_df, awkward_dir, upkeep_sql.REFRESH_CONNECTION_VOCABULARY
        )


def test_quarantine_preserves_raw_values_of_rejected_messages(
    spark, awkward_dir, tmp_path
):
    rejected_df = preparation.strict_assembly_rejects(spark, awkward_dir, str(tmp_path))
    feed_df = read_table(spark, awkward_dir, "connection_feed").select(
        "message_id", *CONNECTIONS.columns
    )
    quarantine_df = (
        VersionedTable(spark, f"{tmp_path}/quarantine").read().select(*feed_df.columns)
    )
    assert_same_rows(
        quarantine_df.collect(),
        feed_df.distinct().join(rejected_df, "message_id", "left_semi").collect(),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "trainable_dir"])
def test_interrupted_retraining_leaves_previous_model_usable(
    spark, request, tables, tmp_path, stop_at_write
):
    data_dir = request.getfixturevalue(tables)
    models = ModelStore(spark, f"{tmp_path}/model")
    with stop_at_write(4, after=False):
        trees.retrain_plan_tree(spark, data_dir, str(tmp_path))
    initial_model = models.load()
    report = sorted(trees.retrain_plan_tree(spark, data_dir, str(tmp_path)).collect())
    assert (models.versions(), models.load(1)) == ([1, 2], initial_model)

    rows = []
    for run, table_name in zip(
        report, ["viewing_history", "viewing_feed"], strict=True
    ):
        rows += brute_force.read_clean_rows(data_dir, table_name, VIEWING)
        infinite_cols_by_row = [
            [name for name in VIEWING.numbers if abs(row[name]) == float("inf")]
            for row in rows
        ]
        valid_rows = [
            row
            for row, infinite_cols in zip(rows, infinite_cols_by_row)
            if not infinite_cols
        ]
        n_classes = len({None, *(row[VIEWING.label] for row in valid_rows)})
        max_bins = max(
            32,
            *(
                len({row[name] for row in valid_rows}) + 1
                for name in VIEWING.categories
            ),
        )
        assert run[1:5] == (
            len(valid_rows),
            len(rows) - len(valid_rows),
            n_classes,
            max_bins,
        )
        reference_tree = brute_force.fit_greedy_tree(valid_rows, VIEWING)
        assert (
            run.train_accuracy
            >= brute_force.accuracy(reference_tree, valid_rows, VIEWING.label) - 0.05
        )
        quarantine_df = VersionedTable(
            spark, f"{tmp_path}/quarantine/model-{run.model_version}"
        ).read()
        assert sorted(row.bad_columns for row in quarantine_df.collect()) == sorted(
            filter(None, infinite_cols_by_row)
        )
