"""NumPy kernels that tasks run on one bounded-size block of rows at a time.

These modules are pickled by value with task closures, so executors don't need the package installed. For that to
work, they may import each other but no other part of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
