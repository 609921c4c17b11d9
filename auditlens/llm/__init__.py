"""Operators that prepare text corpora for language-model training.

Functions of this package travel to Spark's Python workers by value, so the package need not be
installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
