"""A fitted decision tree as plain data: small enough to store as JSON and to compile into a query plan."""

import json
from collections import Counter
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame

from coppice.specs import FeatureSpec

ROOT = 1


def children(node_id: int) -> tuple[int, int]:
    """Return the ids of a node's left and right children."""
    return 2 * node_id, 2 * node_id + 1


def depth_of(node_id: int) -> int:
    """Return a node's depth, where the root has depth 0."""
    return node_id.bit_length() - 1


def path_to(node_id: int) -> list[int]:
    """Return the ids of a node and its ancestors, ending at the root."""
    return [node_id >> shift for shift in range(node_id.bit_length())]


@dataclass(frozen=True)
class Split:
    """A split rule: rows go left if ``feature`` is at most ``threshold`` or, if categorical, is in ``left_values``.

    Category values not seen in training therefore go right.
    """

    feature: str
    threshold: float | None = None
    left_values: list[str] | None = None


@dataclass(frozen=True)
class Node:
    """A tree node, with its training row count per class and, unless it is a leaf, its split.

    Classes that the tree does not list are aggregated into ``other_rows`` (their total count) and ``other_squares``
    (the sum of their squared counts).
    """

    counts: list[int]
    split: Split | None = None
    other_rows: int = 0
    other_squares: int = 0

    @property
    def n_rows(self) -> int:
        """The number of training rows that reached the node."""
        return sum(self.counts) + self.other_rows

    @property
    def n_correct(self) -> int:
        """The number of rows in the majority class."""
        return max(self.counts)

    @property
    def prediction(self) -> int:
        """The index of the majority class. Ties go to the lowest index."""
        return self.counts.index(self.n_correct)

    @property
    def shares(self) -> list[float]:
        """The fraction of the node's rows in each class."""
        n_rows = self.n_rows
        return [count / n_rows for count in self.counts]

    @property
    def gini(self) -> float:
        """The Gini impurity of the node."""
        n_pairs = self.n_rows**2
        return (
            n_pairs - sum(count**2 for count in self.counts) - self.other_squares
        ) / n_pairs


@dataclass(frozen=True)
class Tree:
    """A decision tree classifier for rows cleaned according to ``spec``.

    ``classes`` labels the entries of each node's counts. The last one is None, the extra class for null and unseen
    labels. ``vocabularies`` lists the training values of each categorical feature in index order; high-cardinality
    features are stored in the ``wide_values`` DataFrame instead. A tree grown without binning has neither vocabularies
    nor ``max_bins``, and lists only the classes predicted by at least one node.
    """

    spec: FeatureSpec
    classes: list[str | None]
    nodes: dict[int, Node]
    vocabularies: dict[str, list[str]] | None = None
    max_bins: int | None = None
    wide_values: DataFrame | None = field(default=None, compare=False)

    @property
    def wide_categories(self) -> list[str]:
        """The high-cardinality categorical features, whose values are stored in ``wide_values``."""
        if self.vocabularies is None:
            return []
        return [name for name in self.spec.categories if name not in self.vocabularies]

    @property
    def splits(self) -> dict[int, Split]:
        """The splits of the internal nodes, keyed by node id."""
        return {
            node_id: node.split for node_id, node in self.nodes.items() if node.split
        }

    @property
    def leaves(self) -> dict[int, Node]:
        """The leaf nodes, keyed by node id."""
        return {
            node_id: node for node_id, node in self.nodes.items() if node.split is None
        }

    @property
    def train_rows(self) -> int:
        """The number of rows that the tree was fitted on."""
        return self.nodes[ROOT].n_rows

    @property
    def train_accuracy(self) -> float:
        """The training accuracy, computed from the leaf counts without another pass over the data."""
        return sum(leaf.n_correct for leaf in self.leaves.values()) / self.train_rows

    def class_of(self, node: Node) -> str | None:
        """Return the class that a node predicts."""
        return self.classes[node.prediction]

    def split_counts(self) -> Counter[str]:
        """Count the nodes that split on each feature."""
        return Counter(split.feature for split in self.splits.values())

    def importances(self) -> dict[str, float]:
        """Return feature importances as normalized impurity decrease; all zero for a tree without splits."""
        impurity = {
            node_id: node.n_rows * node.gini for node_id, node in self.nodes.items()
        }
        gains = dict.fromkeys(self.spec.features, 0.0)
        for node_id, split in self.splits.items():
            gains[split.feature] += max(
                impurity[node_id] - sum(map(impurity.get, children(node_id))), 0.0
            )
        total = sum(gains.values())
        return {
            feature: gain / total if total else 0.0 for feature, gain in gains.items()
        }

    def to_json(self) -> str:
        """Serialize the model to single-line JSON, excluding ``wide_values``."""
        return json.dumps(asdict(replace(self, wide_values=None)))

    @classmethod
    def from_json(cls, text: str) -> "Tree":
        """Deserialize a model from the output of :meth:`to_json`."""
        payload = json.loads(text)
        spec_fields = {
            role: names if role == "label" else tuple(names)
            for role, names in payload["spec"].items()
        }
        nodes = {
            int(node_id): Node(
                **node | {"split": node["split"] and Split(**node["split"])}
            )
            for node_id, node in payload["nodes"].items()
        }
        return cls(
            FeatureSpec(**spec_fields),
            payload["classes"],
            nodes,
            payload["vocabularies"],
            payload["max_bins"],
        )
