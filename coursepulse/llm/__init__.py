"""Text-corpus operators: preparing web pages and documents as training data.

The functions that run inside tasks are shipped to the Python workers by value,
so executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
