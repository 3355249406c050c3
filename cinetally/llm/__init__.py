"""Text preprocessing for language model training: filtering, deduplication, formatting and packing.

Operators take documents with ``doc_id`` and ``text`` columns. Nothing else in the library imports them.
"""

import sys

from pyspark import cloudpickle

# Serialize the kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
