"""Embed Python lists in a query plan as array literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence, data_type: str = "array<string>") -> Column:
    """Build an array literal of the given type, even if it is empty or all null.

    ``F.lit`` makes one JVM call per element. This sends a single JSON string, which the optimizer constant-folds into
    the same literal.
    """
    return from_json(lit(json.dumps(list(values))), data_type)
