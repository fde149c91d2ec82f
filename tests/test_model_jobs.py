"""Check jobs that use a fitted tree against a pure-Python traversal of the same tree.

These tables are small enough that MLlib chooses thresholds without sampling, so all jobs fit the same tree.
"""

from collections import Counter, defaultdict

import pytest

from coppice.datasets import CONNECTIONS, VIEWING
from coppice.plans import predictions, trees
from coppice.plans.common_sql import MESSAGES
from coppice.sources.stored_table import VersionedTable
from coppice.streaming import connections, viewing
from tests import brute_force
from tests.brute_force import read_clean_rows, most_common_value, gini, fit_greedy_tree
from tests.compare import assert_same_rows


class TreeTraversal:
    """Reference results from traversing a tree's node table for every training and feed row."""

    def __init__(self, data_dir, spec, nodes_df, model, train, feed):
        self.data_dir = data_dir
        self.spec = spec
        self.model = model
        self.train = train
        self.feed = feed
        self.nodes = {
            node.node_id: node.asDict() | {"predicted": node[-1]}
            for node in nodes_df.collect()
        }
        self.labels = Counter(
            row[spec.label] for row in train if row[spec.label] is not None
        )
        self.seen = {name: {row[name] for row in train} for name in spec.categories}
        self.counts = defaultdict(Counter)
        for row in train:
            for node_id in brute_force.path(self.nodes, row):
                self.counts[node_id][row[spec.label]] += 1
        for row in train + feed:
            row["leaf"] = self.counts[brute_force.path(self.nodes, row)[-1]]
            row["predicted"] = brute_force.predict(self.nodes, row)
            row["correct"] = row["predicted"] == (
                row[spec.label] if row[spec.label] in self.labels else None
            )


def group_rows(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups.items()


def n_correct(rows):
    return sum(row["correct"] for row in rows)


@pytest.fixture(scope="module", params=["small_dir", "trainable_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def plans(spark, data_dir, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("plans"))
    history = read_clean_rows(data_dir, "viewing_history", VIEWING, "viewer_id")
    feed = read_clean_rows(
        data_dir, "viewing_feed", VIEWING, "delivery_id", "watched_at"
    )
    return TreeTraversal(
        data_dir,
        VIEWING,
        trees.fit_plan_tree(spark, data_dir, output),
        f"{output}/model",
        history,
        feed,
    )


@pytest.fixture(scope="module")
def attacks(spark, data_dir, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("attacks"))
    records = read_clean_rows(data_dir, "connection_records", CONNECTIONS)
    feed = read_clean_rows(
        data_dir, MESSAGES, CONNECTIONS, "message_id", "sensor", "observed_at"
    )
    nodes_df = trees.fit_connection_tree(spark, data_dir, output)
    return TreeTraversal(
        data_dir, CONNECTIONS, nodes_df, f"{output}/model", records, feed
    )


def test_node_statistics_match_training_rows(plans, attacks):
    for traversal in (plans, attacks):
        assert traversal.nodes.keys() == traversal.counts.keys()
        for node_id, node in traversal.nodes.items():
            counts = traversal.counts[node_id]
            assert node["depth"] == node_id.bit_length() - 1 <= 5
            assert node["n_rows"] == counts.total()
            assert (
                node["n_correct"] == counts[node["predicted"]] == max(counts.values())
            )


def test_binned_tree_accuracy_is_close_to_exact_on_training_and_feed_rows(
    plans, attacks
):
    for traversal in (plans, attacks):
        exact_nodes = fit_greedy_tree(traversal.train, traversal.spec)
        label = traversal.spec.label
        for rows, tolerance in ((traversal.train, 0.05), (traversal.feed, 0.1)):
            assert (
                n_correct(rows) / len(rows)
                >= brute_force.accuracy(exact_nodes, rows, label, traversal.labels)
                - tolerance
            )


def test_feature_importance(spark, attacks):
    def weighted_gini(node_id):
        return attacks.counts[node_id].total() * gini(attacks.counts[node_id])

    gains = defaultdict(list)
    for node_id, node in attacks.nodes.items():
        if node["feature"]:
            gains[node["feature"]].append(
                weighted_gini(node_id)
                - weighted_gini(2 * node_id)
                - weighted_gini(2 * node_id + 1)
            )
    total_gain = sum(map(sum, gains.values()))
    indexed_features = enumerate(CONNECTIONS.features)
    expected = [
        (name, index, len(gains[name]), sum(gains[name]) / total_gain)
        for index, name in indexed_features
    ]
    assert_same_rows(
        trees.connection_feature_importance(spark, attacks.data_dir).collect(), expected
    )


def test_viewing_predictions(spark, plans, tmp_path):
    classes = [
        *sorted(plans.labels, key=lambda plan: (-plans.labels[plan], plan)),
        None,
    ]

    def to_probabilities(counts):
        return [counts[plan] / counts.total() for plan in classes]

    expected = [
        (
            row["delivery_id"],
            row[VIEWING.label],
            row["predicted"],
            to_probabilities(row["leaf"]),
        )
        for row in plans.feed
    ]
    assert_same_rows(
        predictions.score_viewing_feed(spark, plans.data_dir).collect(), expected
    )
    predictions.score_viewing_feed(
        spark, plans.data_dir, str(tmp_path), model=plans.model
    )
    assert_same_rows(
        VersionedTable(spark, f"{tmp_path}/predictions").read().collect(), expected
    )
    assert not (tmp_path / "model").exists()


def test_connection_predictions(spark, attacks):
    expected = [
        (
            row["message_id"],
            row["label"],
            row["predicted"],
            row["leaf"][row["predicted"]] / row["leaf"].total(),
            sum(
                row[name] not in seen_values
                for name, seen_values in attacks.seen.items()
            ),
        )
        for row in attacks.feed
    ]
    assert_same_rows(
        predictions.score_connection_feed(spark, attacks.data_dir).collect(), expected
    )


def test_confusion_matrix(spark, plans):
    classes = [*plans.labels, None]
    counts = Counter((row[VIEWING.label], row["predicted"]) for row in plans.train)
    expected = [
        (label, pred, counts[label, pred], plans.counts[1][label])
        for label in classes
        for pred in classes
    ]
    assert_same_rows(
        predictions.plan_confusion_matrix(spark, plans.data_dir).collect(), expected
    )


def test_class_accuracy(spark, attacks):
    labelled_rows = [row for row in attacks.feed if row["label"] is not None]
    label_counts, predicted_counts = (
        Counter(row[name] for row in labelled_rows) for name in ("label", "predicted")
    )
    true_positives = Counter(
        row["label"] for row in labelled_rows if row["label"] == row["predicted"]
    )
    expected = [
        (
            label,
            attacks.labels[label],
            label_counts[label],
            predicted_counts[label],
            true_positives[label],
        )
        + tuple(
            true_positives[label] / counts[label] if counts[label] else None
            for counts in (predicted_counts, label_counts)
        )
        for label in attacks.labels | label_counts
    ]
    assert_same_rows(
        predictions.connection_class_accuracy(spark, attacks.data_dir).collect(),
        expected,
    )


def test_segment_accuracy(spark, plans):
    expected = [
        (
            name,
            value,
            value in seen_values,
            len(rows),
            n_correct(rows),
            n_correct(rows) / len(rows),
        )
        for name, seen_values in plans.seen.items()
        for value, rows in group_rows(plans.feed, lambda row: row[name])
    ]
    assert_same_rows(
        predictions.plan_accuracy_by_segment(spark, plans.data_dir).collect(), expected
    )


def test_rule_drift(spark, plans):
    expected = []
    for node_id, node in plans.nodes.items():
        if node["feature"] is None:
            rows = [row for row in plans.feed if row["leaf"] is plans.counts[node_id]]
            train_metrics = (node["n_rows"], node["n_correct"] / node["n_rows"])
            feed_metrics = (len(rows), n_correct(rows) / len(rows) if rows else None)
            expected.append((node_id, node["predicted"], *train_metrics, *feed_metrics))
    assert_same_rows(
        predictions.plan_rule_drift(spark, plans.data_dir).drop("rule").collect(),
        expected,
    )


def test_exact_tree_comparison(spark, plans):
    exact_nodes = fit_greedy_tree(plans.train, VIEWING)
    expected = [
        (
            method,
            len(nodes),
            brute_force.accuracy(nodes, plans.train, VIEWING.label),
            len(plans.feed),
            brute_force.accuracy(nodes, plans.feed, VIEWING.label, plans.labels),
            sum(
                brute_force.predict(nodes, row) != brute_force.predict(exact_nodes, row)
                for row in plans.feed
            ),
        )
        for method, nodes in (("exact", exact_nodes), ("binned", plans.nodes))
    ]
    assert_same_rows(
        trees.compare_exact_plan_tree(spark, plans.data_dir).collect(), expected
    )


def test_predicts_viewer_plans_by_majority_vote(spark, plans):
    expected = []
    for viewer_id, rows in group_rows(plans.train, lambda row: row["viewer_id"]):
        votes = Counter(row["predicted"] for row in rows)
        recorded = most_common_value(Counter(row[VIEWING.label] for row in rows))
        predicted = most_common_value(votes)
        if viewer_id is not None:
            expected.append(
                (
                    viewer_id,
                    len(rows),
                    recorded,
                    predicted,
                    votes[predicted],
                    recorded == predicted,
                )
            )
    assert_same_rows(
        predictions.predict_viewer_plans(spark, plans.data_dir).collect(), expected
    )


def test_streaming_daily_accuracy(spark, plans):
    def count_unseen_labels(rows):
        return sum(row[VIEWING.label] not in (None, *plans.labels) for row in rows)

    days = group_rows(
        plans.feed, lambda row: row["watched_at"] and row["watched_at"].date()
    )
    expected = [
        (
            day,
            len(rows),
            count_unseen_labels(rows),
            n_correct(rows),
            n_correct(rows) / len(rows),
        )
        for day, rows in days
    ]
    assert_same_rows(
        viewing.stream_daily_plan_accuracy(spark, plans.data_dir).collect(), expected
    )


def test_streaming_hourly_alerts(spark, attacks):
    def get_sensor_hour_key(row):
        observed_at = row["observed_at"]
        return (
            row["sensor"],
            observed_at and observed_at.date(),
            observed_at and observed_at.hour,
        )

    expected = [
        (
            *key,
            len(rows),
            sum(row["predicted"] != "benign" for row in rows),
            n_correct(rows),
        )
        for key, rows in group_rows(attacks.feed, get_sensor_hour_key)
    ]
    assert_same_rows(
        connections.stream_score_connections(spark, attacks.data_dir).collect(),
        expected,
    )
