"""Versioned storage for decision tree models."""

import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import SparkSession

from coppice.operators.shaping import report_table
from coppice.operators.tree import Tree
from coppice.sources.paths import escape_glob
from coppice.sources.stored_table import VersionedTable

_SCHEMA = "model string, values_folder string, trained_on string"


class ModelStore:
    """Stores numbered versions of a model, each with its own column roles, vocabularies and classes.

    Publishing is atomic and never modifies earlier versions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, sole_writer: bool = False
    ) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._table = VersionedTable(spark, folder, sole_writer=sole_writer)

    def versions(self) -> list[int]:
        """Return the published versions, oldest first."""
        return self._table.versions()

    def next_version(self) -> int:
        """Return the version number for the next model."""
        return self._table.next_version()

    def publish(
        self, tree: Tree, version: int | None = None, trained_on: str | None = None
    ) -> None:
        """Save a tree as the next version, or as ``version`` if that has not been published yet."""
        values_folder = None
        if tree.wide_values is not None:
            values_folder = f"values-{uuid.uuid4().hex}"
            tree.wide_values.write.parquet(f"{self._folder}/{values_folder}")
        record = tree.to_json(), values_folder, trained_on
        self._table.replace(report_table(self._spark, [record], _SCHEMA), version)

    def load(self, version: int | None = None) -> Tree:
        """Load the latest tree, or the tree as of ``version``."""
        record = self._table.read(version).first()
        tree = Tree.from_json(record.model)
        if not tree.wide_categories:
            return tree
        values_df = self._spark.read.parquet(
            escape_glob(f"{self._folder}/{record.values_folder}")
        )
        return replace(tree, wide_values=values_df)

    def trained_on(self) -> str | None:
        """Return the training data description saved with the latest version, if any."""
        return self._table.read().first().asDict().get("trained_on")

    def first_or_train(self, train_fn: Callable[[], Tree]) -> Tree:
        """Load the first version, training and publishing it if needed, so every restart uses the same model."""
        if not self.versions():
            self.publish(train_fn())
        return self.load(self.versions()[0])
