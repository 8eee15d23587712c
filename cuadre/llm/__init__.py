"""Text corpus preprocessing for language models: filtering, deduplication, scoring, tokenization and formatting.

Unless documented otherwise, operators take *documents*: a DataFrame with an integer ``doc_id`` and a ``text`` column.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
