"""Operators that turn a crawl of documents into training data.

Each module holds one operator with a general interface, and a thin query
function ``(spark, root)`` that applies it to the ``documents`` table under
``root`` with production parameters.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the Python workers by value, so the cluster's machines need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
