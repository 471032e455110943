"""Operators that turn crawled text into training data: cleaning, near-duplicate removal, mixing and packing."""

import sys

from pyspark import cloudpickle

# Functions of these modules run inside tasks; ship them by value so that workers need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
