"""Operators that prepare text, vectors and conversations for training language models.

Each module holds one operator with a general interface and the query that
applies it to the stored tables.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Executors receive the functions of this package by value, so they run without it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
