"""Assemble encoded rows into feature vectors: category indices, then numeric values, then flag indicators.

Stored vectors are plain ``array<double>`` columns, which any engine can read from Parquet. MLlib input uses MLlib's own
vector type.
"""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    when,
)

from coppice.functions.parsing import (
    to_double_array,
    has_missing,
    is_missing,
    matching_column_names,
)
from coppice.operators.vocabulary import Encoder
from coppice.specs import FeatureSpec


def feature_columns(spec: FeatureSpec) -> list[str]:
    """Return the names of the encoded columns that make up the feature vector, in slot order."""
    return [*(f"{name}_idx" for name in spec.categories), *spec.numeric_features]


def assemble_lenient(spec: FeatureSpec) -> Column:
    """Build the feature vector of an encoded row, using NaN for missing values."""
    nan = lit(math.nan)
    return array(*(coalesce(name, nan) for name in feature_columns(spec)))


def assemble_strict(spec: FeatureSpec) -> Column:
    """Build the feature vector of an encoded row. A null or NaN fails the job with an error naming the columns."""
    columns = feature_columns(spec)
    vector = to_double_array(columns)
    message = concat(
        lit("cannot assemble a gap in "),
        array_join(matching_column_names(is_missing, columns), ", "),
    )
    return when(has_missing(vector), raise_error(message)).otherwise(vector)


def assemble_for_mllib(
    df: DataFrame, spec: FeatureSpec, encoder: Encoder, declare_spares: bool = False
) -> DataFrame:
    """Add the ``features`` vector and ``<column>_idx`` columns, including the label's, that MLlib needs for training.

    The indices carry nominal metadata; without it a tree would treat them as continuous. By default only the label
    declares its spare index. A categorical feature's spare index never occurs in training, and declaring it would
    double the subsets that MLlib evaluates for a low-cardinality feature without adding any distinct split.
    """

    def nominal_index(name: str) -> Column:
        n_indices = encoder.spare_index[name] + (declare_spares or name == spec.label)
        metadata = {"ml_attr": {"type": "nominal", "num_vals": n_indices}}
        return col(f"{name}_idx").cast("double").alias(f"{name}_idx", metadata=metadata)

    indexed = encoder.encode(df).select(
        *spec.numeric_features, *map(nominal_index, spec.indexed)
    )
    return build_assembler(spec).transform(indexed)


def build_assembler(spec: FeatureSpec) -> VectorAssembler:
    """Build the MLlib stage that assembles the encoded columns into ``features``."""
    return VectorAssembler(inputCols=feature_columns(spec), outputCol="features")
