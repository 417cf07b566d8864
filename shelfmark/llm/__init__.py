"""Operators that prepare text, pages and vectors for language-model training."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
