"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the tables of a folder.  The functions that tasks run
in Python travel with the job (pickled by value), so executors need only the
third-party libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
