"""Counting the values of text columns, numbering them and replacing them by their numbers.

A vocabulary is a table of ``column_name``, ``category_value`` and a count. Within a column, values are numbered from 0:
the most frequent first, ties by code point. The next free number, the spare index, stands for null and for every value
outside the vocabulary.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    get,
    isnull,
    lit,
    pmod,
    try_divide,
    when,
    zeroifnull,
)

from coppice.functions.literals import array_literal
from coppice.operators.joins import lookup_join
from coppice.operators.ordering import number_rows
from coppice.operators.shaping import report_table, union_sources
from coppice.workspace import checkpoint

VALUE_KEY = ("column_name", "category_value")

# Up to this many values, searching a column's vocabulary in the query plan is as fast as a hash join, and needs no job.
MAX_LITERAL_VALUES = 100


def stack_values(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """One row for each row and column, so that a single pass can aggregate all the columns."""
    return rows.unpivot(list(keep), list(columns), *VALUE_KEY)


def count_values(
    rows: DataFrame, columns: Sequence[str], count: str = "n_rows"
) -> DataFrame:
    """The vocabulary of ``columns``: how many rows hold each value. Nulls are not counted. Works on streams."""
    values = stack_values(rows, columns).filter(col("category_value").isNotNull())
    return values.groupBy(*VALUE_KEY).agg(F.count("*").alias(count))


def index_order(count: str = "n_rows") -> list[Column]:
    """The order in which a column's values are numbered."""
    return [col(count).desc(), col("category_value").asc()]


def index_values(
    vocabulary: DataFrame, count: str = "n_rows", index: str = "idx"
) -> DataFrame:
    """Add each value's number to a vocabulary of any size."""
    return number_rows(vocabulary, ["column_name"], index_order(count), index)


def list_values(
    vocabulary: DataFrame,
    columns: Sequence[str],
    max_values: int,
    count: str = "n_rows",
) -> dict[str, dict[str, int]] | None:
    """For each column, its values in index order with their counts. None if there are over ``max_values`` in all."""
    # Sorting before the limit would make every partition of a large vocabulary send in its own leading values.
    found = (
        vocabulary.filter(col("column_name").isin(*columns))
        .limit(max_values + 1)
        .collect()
    )
    if len(found) > max_values:
        return None
    found.sort(key=lambda row: (-row[count], row.category_value))
    return {
        name: {
            row.category_value: row[count] for row in found if row.column_name == name
        }
        for name in columns
    }


def index_of(value: Column, values: Sequence[str]) -> Column:
    """The place of a value among ``values``, from 0, or the spare index."""
    place = array_position(array_literal(values), value)
    return pmod(coalesce(place, lit(0)) - 1, lit(len(values) + 1)).cast("int")


class Encoder:
    """Replaces the values of ``columns`` by their numbers in a vocabulary. The rows it encodes never change it.

    A column with few values is ``listed`` and looked up in the plan itself. The others stay in a ``table``, which is
    joined.
    """

    def __init__(
        self,
        vocabulary: DataFrame,
        columns: Sequence[str],
        count: str = "n_rows",
        max_literals: int = MAX_LITERAL_VALUES,
    ) -> None:
        listed, self.table = (
            list_values(vocabulary, columns, max_literals * len(columns), count),
            None,
        )
        sizes = {name: len(values) for name, values in (listed or {}).items()}
        if listed is None or any(size > max_literals for size in sizes.values()):
            self.table = checkpoint(index_values(checkpoint(vocabulary), count))
            sizes = dict(self.table.groupBy("column_name").count().collect())
            narrow = [name for name in columns if sizes.get(name, 0) <= max_literals]
            listed = list_values(self.table, narrow, max_literals * len(narrow), count)
        self.listed = listed or {}
        self.spare_index = {name: sizes.get(name, 0) for name in columns}

    @classmethod
    def learn(cls, rows: DataFrame, columns: Sequence[str]) -> "Encoder":
        """An encoder with the vocabulary of ``rows``, which are scanned once for all columns.

        The columns are counted under their numbers, since a name would be hashed and compared along with every value.
        """
        numbers = [str(number) for number in range(len(columns))]
        counted = count_values(rows.select(*columns).toDF(*numbers), numbers)
        # Depending on the count keeps a filter on the name from being pushed down and run on every row.
        name = when(
            col("n_rows") > 0,
            get(array_literal(columns), col("column_name").cast("int")),
        )
        return cls(counted.withColumn("column_name", name), columns)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add an integer ``<column>_idx`` for each column. No index is null and no row is dropped. Works on streams."""
        for name, spare in self.spare_index.items():
            if name not in self.listed:
                indices = self._own(name).select(
                    col("category_value").alias(name), col("idx").alias(f"{name}_idx")
                )
                rows = lookup_join(rows, indices, [name], "left").fillna(
                    {f"{name}_idx": spare}
                )
        return rows.withColumns(
            {
                f"{name}_idx": index_of(col(name), own)
                for name, own in self.listed.items()
            }
        )

    def values_at(self, name: str, indices: Iterable[int]) -> dict[int, str]:
        """The values that have the given numbers in a column. Only these leave the cluster."""
        wanted = set(indices)
        if name in self.listed or not wanted:
            return {
                index: value
                for index, value in enumerate(self.listed.get(name, ()))
                if index in wanted
            }
        asked = report_table(self.table.sparkSession, zip(wanted), "idx int")
        return dict(
            self._own(name).join(asked, "idx").select("idx", "category_value").collect()
        )

    def any_unseen(self) -> Column:
        """Whether an encoded row got the spare index in any column."""
        return reduce(
            or_,
            (col(f"{name}_idx") == spare for name, spare in self.spare_index.items()),
        )

    def _own(self, name: str) -> DataFrame:
        return self.table.filter(col("column_name") == name)


def label_classes(rows: DataFrame, label: str) -> DataFrame:
    """The classes of a model trained on ``rows``, with their sizes. The last one, for null labels, is always there."""
    labelled = rows.select(col(label).alias("category_value"), lit(1).alias("n_rows"))
    extra_class = rows.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("n_rows")
    )
    counts = (
        labelled.unionByName(extra_class, allowMissingColumns=True)
        .groupBy(lit(label).alias("column_name"), "category_value")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    order = [isnull("category_value"), *index_order()]
    return number_rows(
        counts, ["column_name"], order, "label_idx", weights=["n_rows"]
    ).select(
        "label_idx",
        col("category_value").alias(label),
        "n_rows",
        try_divide("n_rows", "n_rows_total").alias("share"),
    )


def unseen_values(
    known: DataFrame, later: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    """The values that ``later`` rows hold in ``columns`` but ``known`` rows never do.

    Each comes with the ``spare_idx`` it would get, the number of distinct ids that hold it (``n_ids``) and the smallest
    of them (``first_id``).
    """
    vocabulary = count_values(known, columns).select(*VALUE_KEY)
    sizes = vocabulary.groupBy("column_name").agg(
        F.count("*").cast("int").alias("spare_idx")
    )
    arrivals = (
        stack_values(later.select(id_column, *columns).distinct(), columns, [id_column])
        .filter(col("category_value").isNotNull())
        .groupBy(*VALUE_KEY)
        .agg(F.count("*").alias("n_ids"), F.min(id_column).alias("first_id"))
    )
    return (
        arrivals.join(vocabulary, list(VALUE_KEY), "left_anti")
        .join(broadcast(sizes), "column_name", "left")  # one row per column
        .select(
            *VALUE_KEY, zeroifnull("spare_idx").alias("spare_idx"), "n_ids", "first_id"
        )
    )


def compare_vocabularies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each value's count and index in two vocabularies, and whether it has ``moved`` or is new."""
    editions = number_rows(
        union_sources({"old": old, "new": new}),
        ["source", "column_name"],
        index_order(),
        "idx",
    )

    def taken_from(edition: str, column: str) -> Column:
        return F.max(when(col("source") == edition, col(column)))

    return (
        editions.groupBy(*VALUE_KEY)
        .agg(
            *(
                zeroifnull(taken_from(edition, "n_rows")).alias(f"{edition}_rows")
                for edition in ("old", "new")
            ),
            *(
                taken_from(edition, "idx").alias(f"{edition}_idx")
                for edition in ("old", "new")
            ),
        )
        .withColumn("moved", ~col("old_idx").eqNullSafe(col("new_idx")))
    )
