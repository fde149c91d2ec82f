"""Check that results are unchanged when some shuffle output is lost and recomputed."""

import pytest
from pyspark.sql.functions import col, greatest, lit

from coppice.operators.joins import lookup_join
from coppice.operators.ordering import number_rows
from coppice.operators.volume import take_arbitrary_rows, replicate_balanced
from tests.compare import assert_same_rows

OPERATORS = {
    "copies": lambda df: replicate_balanced(df, 3000, 3),
    "base": lambda df: take_arbitrary_rows(df, 3000, 100).repartition(4),
    "ranks": lambda df: number_rows(df, ["key"], ["id"], "place"),
    "salted join": lambda df: lookup_join(
        df, df.groupBy("key").count(), ["key"], max_bytes=0
    ),
}


def simulate_shuffle_loss(spark) -> int:
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    n_lost_outputs = 0
    for shuffle_id in sorted(
        map(int, tracker.shuffleStatuses().keySet().mkString(" ").split())
    )[-6:]:
        shuffle_status = tracker.shuffleStatuses().get(shuffle_id)
        for map_index, map_status in enumerate(
            shuffle_status.get().mapStatuses() if shuffle_status.isDefined() else ()
        ):
            if map_index % 2 == 0 and map_status is not None:
                tracker.unregisterMapOutput(
                    shuffle_id, map_index, map_status.location()
                )
                n_lost_outputs += 1
    return n_lost_outputs


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_loss(spark, name):
    df = (
        spark.range(3000, numPartitions=6)
        .distinct()
        .withColumn("key", greatest(col("id") % 9 - 3, lit(0)))
    )
    result_df = OPERATORS[name](df)
    expected = result_df.collect()
    assert simulate_shuffle_loss(spark) > 0
    assert_same_rows(result_df.collect(), expected)
