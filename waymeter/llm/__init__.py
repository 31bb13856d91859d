"""Operators that turn a text corpus into training data for language models.

Each module defines one DataFrame operator and a job that applies it to a directory of tables.
Nothing else in the library depends on this package.

Column names are passed as parameters. Extra input columns are allowed under any name: operators
that add columns overwrite those of the same name, and the other operators ignore them.
"""

import sys

from pyspark import cloudpickle

# Pickle UDFs by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
