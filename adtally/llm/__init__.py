"""Operators that prepare a text corpus for training language models.

Operators that compute document metrics return `doc_id` and their own columns, one row per input row,
and ignore all other columns. Operators that filter documents return the input columns unchanged.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
