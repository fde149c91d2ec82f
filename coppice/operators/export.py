"""Export a fitted tree as a pipeline of built-in MLlib stages that any Spark job can use without this library."""

import json

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel

from coppice.operators.assembly import build_assembler
from coppice.operators.training import FitResult


def build_mllib_pipeline(fit: FitResult) -> PipelineModel:
    """Build a pipeline that indexes and assembles cleaned rows, and adds the ``predicted`` class name.

    The tree must have been fitted with ``stock_routing``, or the pipeline and the tree may disagree on unseen values.
    """
    tree = fit.tree
    categories = list(fit.tree.spec.categories)
    if tree.wide_categories:
        raise ValueError(
            f"an MLlib indexer cannot look values up in a table: {', '.join(tree.wide_categories)}"
        )
    indexers = [
        StringIndexerModel.from_labels(
            tree.vocabularies[name], name, f"{name}_idx", handleInvalid="keep"
        )
        for name in categories
    ]
    # Hex-encode the class names to avoid SQL escaping. MLlib's IndexToString is not used because it cannot return null.
    classes_sql = f"from_json(string(X'{json.dumps(tree.classes).encode().hex()}'), 'array<string>')"
    decoder = SQLTransformer(
        statement=f"SELECT *, get({classes_sql}, int(prediction)) AS predicted FROM __THIS__"
    )
    return PipelineModel([*indexers, build_assembler(tree.spec), fit.model, decoder])
