"""Preparing text for language-model training: cleaning, deduplication and encoding.

Each module holds one operator over DataFrames with a text column; ``jobs`` applies them
to stored tables. Functions that run on executors are sent along with each job, so executors
need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
