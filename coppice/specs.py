"""Job configuration: column roles, file layout, tree hyperparameters and parallelism."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

FALLBACK_CORES = 4
TASKS_PER_CORE = 2


@dataclass(frozen=True)
class FeatureSpec:
    """The role of each raw column. Roles are declared, never inferred: ``4`` and ``4.0`` are distinct category values.

    Any column that is not the label, a category or a flag is treated as numeric.
    """

    columns: tuple[str, ...]
    label: str
    categories: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        role_cols = (self.label, *self.categories, *self.flags)
        lowercase_names = [name.lower() for name in (*self.columns, *self.indicators)]
        if unknown_cols := [name for name in role_cols if name not in self.columns]:
            raise ValueError(f"not among the columns: {', '.join(unknown_cols)}")
        if len(set(role_cols)) < len(role_cols) or len(set(lowercase_names)) < len(
            lowercase_names
        ):
            raise ValueError(
                "every column needs a name of its own and exactly one role"
            )
        if invalid_names := [
            name for name in self.columns if "." in name or "`" in name
        ]:
            raise ValueError(
                f"column names may not hold dots or backticks: {', '.join(invalid_names)}"
            )
        if not self.features:
            raise ValueError("at least one column must be a feature")

    @property
    def numbers(self) -> tuple[str, ...]:
        """The numeric columns, parsed as doubles, in schema order."""
        return tuple(
            name
            for name in self.columns
            if name not in (self.label, *self.categories, *self.flags)
        )

    @property
    def indicators(self) -> tuple[str, ...]:
        """The 0/1 indicator columns that replace the flag columns."""
        return tuple(f"{name}_num" for name in self.flags)

    @property
    def numeric_features(self) -> tuple[str, ...]:
        """The features that a tree splits by threshold."""
        return (*self.numbers, *self.indicators)

    @property
    def features(self) -> tuple[str, ...]:
        """The cleaned feature columns, in feature vector order."""
        return (*self.categories, *self.numeric_features)

    @property
    def indexed(self) -> tuple[str, ...]:
        """The string columns that are indexed with a vocabulary."""
        return (*self.categories, self.label)


@dataclass(frozen=True)
class CsvLayout:
    """The required columns of a CSV file, matched by name if it has a header and by position otherwise."""

    columns: tuple[str, ...]
    has_header: bool


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a decision tree that uses Gini impurity.

    A categorical feature with ``k`` values needs ``k + 1`` bins, because one is reserved for unseen values. With
    ``widen_bins``, ``max_bins`` is raised to fit the highest-cardinality feature; otherwise exceeding it is an error.

    Unseen values are routed to the side of a split with more category values. With ``stock_routing``, they are routed
    as in a pipeline of built-in MLlib stages, so such a pipeline can be used in place of the tree.
    """

    max_depth: int = 5
    max_bins: int = 32
    seed: int = 42
    widen_bins: bool = False
    stock_routing: bool = False


@dataclass(frozen=True)
class Parallelism:
    """Settings that determine a table's partition count. ``cores`` defaults to the cluster's default parallelism."""

    tasks_per_core: int = TASKS_PER_CORE
    min_partitions: int = 0
    cores: int | None = None

    def __post_init__(self) -> None:
        if (
            self.tasks_per_core < 1
            or self.min_partitions < 0
            or (self.cores is not None and self.cores < 1)
        ):
            raise ValueError(
                f"cores and tasks per core must be positive and the minimum not negative: {self}"
            )

    def available_cores(self, spark: SparkSession) -> int:
        """Return the number of cores available to the job."""
        return self.cores or spark.sparkContext.defaultParallelism or FALLBACK_CORES

    def partitions(self, spark: SparkSession) -> int:
        """Return the target partition count: cores times tasks per core, but at least ``min_partitions``."""
        return max(
            self.available_cores(spark) * self.tasks_per_core, self.min_partitions
        )
