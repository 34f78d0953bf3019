"""Operators that turn raw text into training data for language models.

Each operator takes and returns DataFrames. *Documents* have an integer ``doc_id`` and a ``text`` column;
a *word* is a sequence of characters other than ASCII whitespace. Columns added by an operator
overwrite input columns with the same name, and all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
