"""Operators that turn a table of documents into training data for language models.

They read the columns ``doc_id`` (an integer) and ``text``. Output columns overwrite existing columns of the same name;
other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
