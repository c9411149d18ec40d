"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame -> DataFrame functions, and beside it the
query that applies the operator to the tables of a folder. Nothing outside this
subpackage imports it.

Python functions of this subpackage run inside tasks; they are shipped by value, so
executors need the third-party libraries but not an installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
