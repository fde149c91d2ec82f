"""Tests for retraining on high-cardinality feeds, monthly backtesting and model export."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, spark_partition_id

from coppice.datasets import VIEWING
from coppice.operators.cleaning import clean
from coppice.operators.evaluation import confusion_matrix
from coppice.operators.tree import Node, Tree
from coppice.plans import trees
from coppice.sources.tables import read_table
from tests import brute_force
from tests.brute_force import read_clean_rows, gini
from tests.compare import assert_same_rows
from tests.made_up import land_file, make_sparse_table, write_sparse_tables


def sessions(n_rows, device, plan, **extra_fields):
    return [{"device_type": device, "subscription_plan": plan, **extra_fields}] * n_rows


def test_retraining_increases_max_bins_to_fit_feed_and_is_idempotent(spark, tmp_path):
    feed = [
        {"genre_primary": f"genre {i}", "subscription_plan": "Max"}
        for i in range(21_000)
    ]
    data_dir = write_sparse_tables(
        tmp_path / "in", viewing_history=sessions(10, "tv", "Lite"), viewing_feed=feed
    )
    for _ in range(2):
        report = trees.retrain_plan_tree(spark, data_dir, f"{tmp_path}/out").collect()
        assert report == [(1, 10, 0, 2, 32, 1.0), (2, 21_010, 0, 3, 21_002, 1.0)]
    land_file(
        tmp_path / "in",
        "viewing_feed",
        make_sparse_table("viewing_feed", [{"age": "inf"}]),
    )
    assert trees.retrain_plan_tree(spark, data_dir, f"{tmp_path}/out").collect()[
        2:
    ] == [(3, 21_010, 1, 3, 21_002, 1.0)]


def test_backtest_scores_each_month_using_only_earlier_data(spark, tmp_path):
    december = datetime(2024, 12, 31, 23, 59)
    january = datetime(2025, 1, 1)
    april = datetime(2025, 4, 30, 23)
    history = [
        *sessions(2, "tv", "Max", watched_at=december),
        *sessions(2, "phone", None, watched_at=december),
        *sessions(3, "tv", "Core", watched_at=january),
        *sessions(1, "phone", "New", watched_at=january),
        *sessions(4, "tv", "Core", watched_at=april),
        *sessions(1, "phone", "New", watched_at=april),
        *sessions(50, "tv", "Undated"),
    ]
    report_df = trees.backtest_plan_retraining(
        spark, write_sparse_tables(tmp_path / "all", viewing_history=history)
    )
    expected = [
        (date(2025, 1, 1), 4, 4, 1.0, 0.25, 0.25),
        (date(2025, 4, 1), 8, 5, 0.625, 0.8, 0.2),
    ]
    assert_same_rows(report_df.collect(), expected)
    single_month_dir = write_sparse_tables(
        tmp_path / "one", viewing_history=history[:4]
    )
    assert trees.backtest_plan_retraining(spark, single_month_dir).collect() == []


@pytest.mark.parametrize("tables", ["sample_dir", "trainable_dir"])
def test_routing_audit_and_saved_pipeline_match_reference_traversal(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    audit_rows = trees.audit_unseen_routing(spark, data_dir, str(tmp_path)).collect()
    nodes = {
        node.node_id: node.asDict() | {"predicted": node.predicted_plan}
        for node in audit_rows
    }
    history = read_clean_rows(data_dir, "viewing_history", VIEWING)
    feed = read_clean_rows(data_dir, "viewing_feed", VIEWING, "delivery_id")
    for row in history + feed:
        row["path"] = brute_force.path(nodes, row)

    for node in audit_rows:
        train_rows, feed_rows = (
            [row for row in rows if node.node_id in row["path"]]
            for rows in (history, feed)
        )
        unseen = changed = []
        if node.left_values is not None:
            seen_values = {row[node.feature] for row in history}
            unseen = [row for row in feed_rows if row[node.feature] not in seen_values]
            rerouted_node = nodes[node.node_id] | {
                "left_values": {row[node.feature] for row in unseen}
            }
            rerouted_tree = nodes | {node.node_id: rerouted_node}
            changed = [
                row
                for row in unseen
                if brute_force.predict(rerouted_tree, row)
                != brute_force.predict(nodes, row)
            ]
            impurity_by_value = {
                value: gini(
                    Counter(
                        row[VIEWING.label]
                        for row in train_rows
                        if row[node.feature] == value
                    )
                )
                for value in {row[node.feature] for row in train_rows}
            }
            left_impurities = [
                impurity_by_value.pop(value) for value in node.left_values
            ]
            assert (
                len(seen_values) <= 4
                or max(left_impurities) <= min(impurity_by_value.values()) + 1e-12
            )
        assert (node.n_rows, node.feed_rows) == (len(train_rows), len(feed_rows))
        assert (node.n_unseen, node.n_changed) == (len(unseen), len(changed))
    assert sum(node.n_changed for node in audit_rows) > 0

    cleaned_df = clean(
        read_table(spark, data_dir, "viewing_feed"), VIEWING, keep=["delivery_id"]
    ).drop(VIEWING.label)
    scored_df = (
        PipelineModel.load(f"{tmp_path}/pipeline")
        .transform(cleaned_df)
        .select("delivery_id", "predicted")
    )
    assert dict(scored_df.collect()) == {
        row["delivery_id"]: brute_force.predict(nodes, row) for row in feed
    }


def test_large_confusion_matrix_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    tree = Tree(VIEWING, [*map(str, range(399)), None], {1: Node([1] * 400)})
    matrix_df = confusion_matrix(
        session.range(400).select(col("id").cast("string").alias(VIEWING.label)), tree
    )
    partition_sizes = [
        row["count"]
        for row in matrix_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400**2 and max(partition_sizes) < 400**2 / 6
