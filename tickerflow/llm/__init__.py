"""Operators that turn raw text tables into language-model training data.

Each module holds one operator on DataFrames and a job that applies it to the
tables under a root folder.  Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so jobs also run
# where the package is installed on the driver alone.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
