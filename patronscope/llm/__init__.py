"""Operators that prepare text corpora for language-model training.

Their Python functions travel to the executors by value, so a cluster needs
the third-party packages they use but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
