"""Text corpus preparation for language model training: filtering, deduplication, scoring and encoding.

Documents are rows with ``doc_id`` and ``text`` columns. Operators that add columns overwrite input columns with
the same names and pass all others through. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
