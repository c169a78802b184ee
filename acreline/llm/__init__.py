"""Operators that prepare a text corpus for training a language model.

Documents are DataFrames with the columns ``doc_id`` and ``text``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
