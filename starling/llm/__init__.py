"""Training-data operators: tokenising, filtering, deduplicating, mixing and searching
large text and embedding tables.

Functions of this package that run in Python workers travel with their task, so a cluster
needs no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
