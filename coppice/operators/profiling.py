"""Data profiling reports on raw columns and the effects of cleaning them.

Columns are unpivoted before parsing, so one scan and one small loop cover a table of any width.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    posexplode,
    row_number,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from coppice.functions.parsing import (
    CATEGORY_FILL_VALUE,
    NUMERIC_FILL_VALUE,
    clean_category,
    clean_flag,
    clean_number,
    is_finite,
    is_infinite,
    is_missing,
    parse_flag,
    parse_number,
)
from coppice.operators.ordering import running_totals, weighted_mean, weighted_median
from coppice.operators.shaping import slot_name, stack_columns, sum_by_slot
from coppice.operators.vocabulary import VALUE_KEY, stack_values
from coppice.specs import FeatureSpec

# HyperLogLog sketches use 2 ** 14 buckets, for a standard error below 1%.
_DISTINCT_SKETCH_BITS = 14

# KLL quantile sketches of this size have a rank error below 0.15%.
_QUANTILE_SKETCH_SIZE = 2000

# A column's per-task sketches are first merged in this many groups so that no single task receives them all.
_SKETCH_GROUPS = 256


def profile_missing_values(raw_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """For each raw column, count the values that cleaning replaces, by reason, and those equal to the fill value."""
    columns = (*spec.numbers, *spec.flags, *spec.categories, spec.label)
    slot = col("slot")
    text = col("value")
    parsed = col("parsed")
    is_numeric = slot < len(spec.numeric_features)
    is_feature = slot < len(spec.features)
    as_double = when(slot < len(spec.numbers), parse_number(text)).when(
        is_numeric, parse_flag(text).cast("double")
    )
    checks = {
        "n_null": text.isNull(),
        "n_unparsable": is_numeric & text.isNotNull() & parsed.isNull(),
        "n_nan": isnan(parsed),
        "n_infinite": is_infinite(parsed),
        "n_like_filler": when(is_numeric, parsed == NUMERIC_FILL_VALUE).otherwise(
            is_feature & (text == CATEGORY_FILL_VALUE)
        ),
    }
    counts_df = (
        stack_columns(raw_df, columns)
        .withColumn("parsed", as_double)
        .groupBy("slot")
        .agg(
            count("*").alias("n_rows"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
        )
    )
    n_missing = col("n_null") + col("n_unparsable") + col("n_nan")
    return sum_by_slot(counts_df, len(columns)).select(
        slot_name(columns).alias("column_name"),
        "n_rows",
        "n_null",
        "n_unparsable",
        "n_nan",
        "n_infinite",
        when(is_feature, n_missing).otherwise(0).alias("n_filled"),
        "n_like_filler",
    )


def top_unparsable_values(
    raw_df: DataFrame, numeric_cols: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most frequent non-numeric strings in each column, breaking ties by code point."""
    text = col("value")
    frequency_window = Window.partitionBy("slot").orderBy(desc("n_rows"), text)
    # Spark applies the rank limit in every task before the shuffle, so no task receives a whole column.
    return (
        stack_columns(raw_df, numeric_cols)
        .filter(text.isNotNull() & parse_number(text).isNull())
        .groupBy("slot", text)
        .agg(count("*").alias("n_rows"))
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") <= top_n)
        .select(
            slot_name(numeric_cols).alias("column_name"),
            "place",
            text.alias("raw_text"),
            "n_rows",
        )
    )


def profile_flag_values(raw_df: DataFrame, flag_col: str) -> DataFrame:
    """Return each distinct raw value of a flag column with its parsed value, cleaned indicator and row count."""
    text = col("raw_text")
    counts_df = raw_df.groupBy(col(flag_col).alias("raw_text")).agg(
        count("*").alias("n_rows")
    )
    return counts_df.select(
        text,
        parse_flag(text).alias("parsed"),
        clean_flag(text).alias(f"{flag_col}_num"),
        "n_rows",
    )


def imputation_effect(raw_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute the per-class mean and exact median of each numeric column, before and after imputation.

    Infinite values are excluded from all statistics.
    """
    keys = [spec.label, "slot"]
    number = col("number")
    counts_df = (
        stack_columns(raw_df, spec.numbers, keep=[spec.label])
        .select(*keys, parse_number(col("value")).alias("number"))
        .groupBy(
            *keys,
            when(is_finite(number), number)
            .otherwise(NUMERIC_FILL_VALUE)
            .alias("value"),
        )
        .agg(
            count_if(is_finite(number)).alias("before"),
            count_if(is_missing(number)).alias("filled"),
        )
        .withColumn("after", col("before") + col("filled"))
    )
    return (
        running_totals(counts_df, keys, ["value"], ["before", "after"])
        .groupBy(spec.label, slot_name(spec.numbers).alias("column_name"))
        .agg(
            F.sum("before").alias("n_present"),
            F.sum("filled").alias("n_filled"),
            weighted_mean("value", "before").alias("mean_before"),
            weighted_mean("value", "after").alias("mean_after"),
            weighted_median("value", "before").alias("median_before"),
            weighted_median("value", "after").alias("median_after"),
        )
    )


def check_training_readiness(
    raw_df: DataFrame, spec: FeatureSpec, max_bins: int
) -> DataFrame:
    """Check whether each feature, once cleaned, is valid for training with ``max_bins`` bins.

    A categorical feature needs one bin per distinct value plus one extra. The bin count is capped at the row count.
    """
    slot = col("slot")
    text = col("value")
    finding = col("finding")
    is_category = slot < len(spec.categories)
    is_numeric = ~is_category & (slot < len(spec.categories) + len(spec.numbers))
    # Group categorical features by value, and numeric features only by whether they are infinite.
    group_key = when(is_category, clean_category(text)).when(
        is_numeric & is_infinite(parse_number(text)), "infinite"
    )
    counts_df = (
        stack_columns(raw_df, (*spec.categories, *spec.numbers, *spec.flags))
        .groupBy(slot, group_key.alias("finding"))
        .agg(count("*").alias("n_rows"))
        .select(
            slot,
            "n_rows",
            lit(1).alias("n_values"),
            when(is_numeric & finding.isNotNull(), col("n_rows")).alias("n_infinite"),
        )
    )
    bins_needed = when(is_category, col("n_values") + 1)
    bins_allowed = least("n_rows", lit(max_bins)).cast("int")
    is_ready = (
        (col("n_rows") > 0)
        & (col("n_infinite") == 0)
        & (~is_category | (bins_needed <= bins_allowed))
    )
    return sum_by_slot(counts_df, len(spec.features)).select(
        slot_name(spec.features).alias("feature"),
        bins_needed.alias("bins_needed"),
        bins_allowed.alias("bins_allowed"),
        "n_infinite",
        is_ready.alias("ready"),
    )


def column_cardinality(df: DataFrame) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count. Only sketches are shuffled."""
    # Hashing lets one sketch function accept any type, and count the empty string, which it would otherwise skip.
    hashes = [
        when(isnotnull(f"`{name}`"), xxhash64(f"`{name}`")) for name in df.columns
    ]
    sketch_agg = hll_sketch_agg("value", _DISTINCT_SKETCH_BITS)
    counts_df = _sketch_by_slot(
        stack_columns(df, hashes), sketch_agg, hll_union_agg
    ).select(
        "slot",
        col("n_values").alias("n_present"),
        hll_sketch_estimate("sketch").alias("approx_distinct"),
    )
    column_name = slot_name(df.columns).alias("column_name")
    return sum_by_slot(counts_df, len(hashes)).select(
        column_name, "n_present", "approx_distinct"
    )


def bin_thresholds(
    raw_df: DataFrame, numeric_cols: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute ``n_bins - 1`` approximate equal-frequency bin thresholds for each cleaned numeric column.

    Duplicate thresholds are kept. Only sketches are shuffled.
    """
    stacked_df = stack_columns(raw_df, numeric_cols).withColumn(
        "value", clean_number(col("value"))
    )
    sketch_agg = kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([i / n_bins for i in range(1, n_bins)])
    )
    return (
        _sketch_by_slot(stacked_df, sketch_agg, kll_merge_agg_double)
        .select(
            slot_name(numeric_cols).alias("feature"),
            posexplode(quantiles).alias("place", "threshold"),
            "n_values",
        )
        .select(
            "feature",
            (col("place") + 1).alias("cut_no"),
            "threshold",
            col("n_values").alias("n_rows"),
        )
    )


def _sketch_by_slot(
    stacked_df: DataFrame, sketch_agg: Column, merge_fn: Callable[[str], Column]
) -> DataFrame:
    """Compute a sketch and non-null count for each unpivoted column using a two-stage aggregation."""
    return (
        stacked_df.withColumn("group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("slot", "group")
        .agg(sketch_agg.alias("sketch"), count("value").alias("n_values"))
        .groupBy("slot")
        .agg(merge_fn("sketch").alias("sketch"), F.sum("n_values").alias("n_values"))
    )


def subset_coverage(
    df: DataFrame, columns: Sequence[str], base_filter: Column
) -> DataFrame:
    """Compute value counts and proportions for ``columns``, nulls included, overall and within ``base_filter``."""
    flagged_df = df.withColumn("in_base", base_filter)
    count_aggs = [count("*").alias("n_all"), count_if("in_base").alias("n_base")]
    totals = flagged_df.agg(*count_aggs).first()
    fractions = {
        f"share_{scope}": try_divide(f"n_{scope}", lit(totals[f"n_{scope}"]))
        for scope in ("all", "base")
    }
    return (
        stack_values(flagged_df, columns, ["in_base"])
        .groupBy(*VALUE_KEY)
        .agg(*count_aggs)
        .withColumns(fractions)
    )
