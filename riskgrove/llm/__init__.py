"""Operators that prepare a document corpus as training data for language models.

They read ``doc_id`` (an integer) and ``text`` from a DataFrame, and ignore any columns they don't
explicitly use, regardless of name. Nothing else in riskgrove depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value into task closures, so executors only need its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
