"""NumPy and Arrow kernels that process batches in Spark's Python tasks.

They import nothing else from the library and are pickled by value with the tasks that use them, so the library
does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
