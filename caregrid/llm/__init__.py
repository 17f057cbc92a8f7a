"""Operators that prepare a text corpus for training language models.

Nothing else in caregrid depends on this package. Its task code is pickled by value with each job, so executors
need only numpy and pyarrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
