"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and has its own module; `queries` applies them to the tables
in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
