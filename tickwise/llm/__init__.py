"""Operators that prepare text and embeddings as training data for language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
stored tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, which need no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
