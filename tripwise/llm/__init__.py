"""Corpus operators for preparing language-model training data.

Each module holds one operator with a general interface; ``queries`` applies them to the
stored corpus tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel inside the tasks that use them, so executors need the
# third-party libraries but not this library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
