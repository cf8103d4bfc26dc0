"""Training corpus preparation: text extraction, filtering, deduplication and packing.

Each operator module transforms DataFrames, and `jobs` applies them to the tables in an input
directory. Nothing else in the library depends on this package.

Unless an operator documents otherwise, null text is treated as empty, ``doc_id`` may be null or
duplicated, each input row produces one output row, and unreferenced columns are never read. Each
document is processed in full within a single task regardless of length, and empty input produces
empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
