"""NumPy and Arrow kernels that a task runs on one bounded chunk, bucket, tile or shard.

These modules are pickled by value with task closures, so executors don't need the package installed. For that to
work, they may import each other but nothing else from the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
