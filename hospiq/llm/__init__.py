"""Operators that prepare text for language-model training.

Each module holds one operator as a function from DataFrames and parameters to
a DataFrame; ``queries`` applies them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, which so need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
