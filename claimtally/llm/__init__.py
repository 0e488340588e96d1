"""Text preprocessing for language model training: filtering, deduplication, scoring, mixing and packing.

The operators take a DataFrame with an integer `doc_id` column and a `text` column. Words are delimited by
ASCII whitespace, and a null text has no words. Ids may be null or duplicated. Operators read only the
columns they specify, regardless of what any other columns are named.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
