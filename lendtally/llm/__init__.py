"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Row-wise operators return their input with additional columns. An input column with the same name as an
output column is overwritten; all others pass through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
