"""Per-row helpers.

Most build Spark SQL expression strings, which keep formulas readable and run in the JVM. The few
that need loops over a track's vertices are Arrow UDFs, vectorised over the whole batch.
"""

import sys

from pyspark import cloudpickle

# Pickle UDFs by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
