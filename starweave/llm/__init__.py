"""Text corpus preprocessing for language-model training: filtering, deduplication and tokenisation.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Both may contain nulls or
duplicates. Operators that add columns overwrite any with the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
