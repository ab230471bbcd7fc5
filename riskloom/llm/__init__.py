"""Text corpus preparation for language model training: scoring, filtering, deduplication, mixing and tokenization.

There are two kinds of operators. Row-wise operators preserve all input rows and columns and add their output columns,
overwriting any input column of the same name. Cross-row operators return one row per id, and handle null and duplicate
ids in the same way as ``tables.deduplicate_by_id``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
