"""Measure feature drift between the training data and newer data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from coppice.operators.ordering import running_totals
from coppice.operators.shaping import slot_name, stack_columns
from coppice.specs import FeatureSpec
from coppice.workspace import checkpoint


def feature_drift(
    train_df: DataFrame, new_df: DataFrame, spec: FeatureSpec, period: str
) -> DataFrame:
    """Compute ``n_rows`` and a drift ``distance`` per ``feature`` and non-null ``period`` of the cleaned ``new_df``.

    Numeric features use the Kolmogorov-Smirnov distance and categorical features the total variation distance. Both are
    exact, range from 0 to 1, and are null without training rows. Both need only the values observed in a period, which
    avoids cross joining periods with all training values: two empirical CDFs are furthest apart at or just before a
    step of either one, and the probability mass gained by some values equals the mass lost by the rest.
    """
    empty_text = lit("").alias("text")
    zero_number = lit(0.0).alias("number")
    values = [struct(col(name).alias("text"), zero_number) for name in spec.categories]
    values += [
        struct(empty_text, col(name).alias("number")) for name in spec.numeric_features
    ]
    df = new_df.select(period, *spec.features).unionByName(
        train_df.select(*spec.features), allowMissingColumns=True
    )
    grouped = stack_columns(df, values, keep=[period]).groupBy(
        period, "slot", "value.text", "value.number"
    )
    counts = checkpoint(grouped.agg(count("*").alias("n")))
    value_keys = ["text", "number"]

    n_train = F.sum(when(isnull(period), col("n")).otherwise(0)).alias("known")
    train_counts = running_totals(
        counts.groupBy("slot", *value_keys).agg(n_train),
        ["slot"],
        value_keys,
        ["known"],
    )
    period_counts = running_totals(
        counts.filter(isnotnull(period)), [period, "slot"], value_keys, ["n"]
    )

    pmf_diff = col("n") / col("n_total") - try_divide("known", "known_total")
    cdf_diff = col("n_so_far") / col("n_total") - try_divide(
        "known_so_far", "known_total"
    )
    distance = when(
        col("slot") < len(spec.categories), F.sum((pmf_diff + F.abs(pmf_diff)) / 2)
    ).otherwise(F.max(greatest(F.abs(cdf_diff), F.abs(cdf_diff - pmf_diff))))
    return (
        period_counts.join(train_counts, ["slot", *value_keys])
        .groupBy(period, "slot")
        .agg(F.sum("n").alias("n_rows"), distance.alias("distance"))
        .select(period, slot_name(spec.features).alias("feature"), "n_rows", "distance")
        .withColumn(
            "distance", when(col("distance") > 1, 1.0).otherwise(col("distance"))
        )  # clamp rounding error
    )
