"""Operators that turn a raw text corpus into training data for language models.

All operators follow three conventions. Column names are passed as arguments. An operator that adds
columns overwrites existing columns of the same name and preserves all others. Empty input produces
empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
