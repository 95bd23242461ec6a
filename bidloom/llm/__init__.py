"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and packing.

Operators take and return DataFrames. Documents have ``doc_id`` (bigint) and ``text`` columns. An operator
that adds columns overwrites input columns with the same names and passes all others through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
