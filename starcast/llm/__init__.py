"""Operators that prepare a text corpus for training language models.

Operators read only their documented columns, so extra columns never cause name collisions. Unless
stated otherwise, they return one row per input row, including rows with null or duplicate ids, and
treat null text as an empty string. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
