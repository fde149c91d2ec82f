"""Brute-force reference implementations of the tree algorithms, with rows as plain dictionaries."""

from collections import Counter, defaultdict

from coppice.plans.common_sql import cleaned
from coppice.specs import FeatureSpec
from tests.compare import query


def read_clean_rows(
    data_dir: str, table: str, spec: FeatureSpec, *keep_cols: str
) -> list[dict]:
    return query(
        data_dir, f"SELECT * FROM {cleaned(table, spec, *keep_cols)}"
    ).to_pylist()


def gini(counts: Counter) -> float:
    return 1 - sum((count / counts.total()) ** 2 for count in counts.values())


def most_common_value(counts: Counter):
    """Return the most frequent value, breaking ties in ascending order with nulls last."""
    return min(counts, key=lambda label: (-counts[label], label is None, label))


def fit_greedy_tree(
    rows: list[dict], spec: FeatureSpec, max_depth: int = 5, node_id: int = 1
) -> dict[int, dict]:
    """Fit a tree by trying every threshold and single-category split at each node. Return node table rows by id."""
    counts = Counter(row[spec.label] for row in rows)
    depth = node_id.bit_length() - 1
    node = {
        "depth": depth,
        "n_rows": len(rows),
        "gini": gini(counts),
        "predicted": most_common_value(counts),
    }
    node |= {"feature": None, "threshold": None, "left_values": None}
    splits = list(_candidate_splits(rows, spec, counts)) if depth < max_depth else []
    min_impurity = min((impurity for impurity, _ in splits), default=node["gini"])
    if node["gini"] - min_impurity <= 1e-9:
        return {node_id: node}
    node |= next(
        split for impurity, split in splits if impurity <= min_impurity + 1e-12
    )
    left, right = (
        [row for row in rows if goes_left(node, row) == is_left]
        for is_left in (True, False)
    )
    descendants = fit_greedy_tree(left, spec, max_depth, 2 * node_id) | fit_greedy_tree(
        right, spec, max_depth, 2 * node_id + 1
    )
    return {node_id: node} | descendants


def _candidate_splits(rows: list[dict], spec: FeatureSpec, counts: Counter):
    for feature in spec.features:
        counts_by_value = defaultdict(Counter)
        for row in rows:
            counts_by_value[row[feature]][row[spec.label]] += 1
        left = Counter()
        for value in sorted(counts_by_value):
            left = (
                counts_by_value[value]
                if feature in spec.categories
                else left + counts_by_value[value]
            )
            if right := counts - left:
                impurity = (
                    left.total() * gini(left) + right.total() * gini(right)
                ) / len(rows)
                rule = (
                    {"left_values": [value]}
                    if feature in spec.categories
                    else {"threshold": value}
                )
                yield impurity, {"feature": feature} | rule


def goes_left(node: dict, row: dict) -> bool:
    value = row[node["feature"]]
    return (
        value <= node["threshold"]
        if node["left_values"] is None
        else value in node["left_values"]
    )


def path(nodes: dict[int, dict], row: dict) -> list[int]:
    """Return the node ids on a row's decision path, from root to leaf."""
    node_ids = [1]
    while nodes[node_ids[-1]]["feature"] is not None:
        node_ids.append(2 * node_ids[-1] + (not goes_left(nodes[node_ids[-1]], row)))
    return node_ids


def predict(nodes: dict[int, dict], row: dict):
    return nodes[path(nodes, row)[-1]]["predicted"]


def accuracy(
    nodes: dict[int, dict],
    rows: list[dict],
    label_col: str,
    known_labels: set | None = None,
) -> float:
    """Return the fraction of correct predictions. Labels not in ``known_labels``, if given, are treated as null."""
    labels = (
        (
            row[label_col]
            if known_labels is None or row[label_col] in known_labels
            else None
        )
        for row in rows
    )
    return sum(
        predict(nodes, row) == actual for row, actual in zip(rows, labels)
    ) / len(rows)
