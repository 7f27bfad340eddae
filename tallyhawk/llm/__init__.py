"""Operators that prepare text and embeddings for training language models. See README.md in this folder.

Each operator reads only the columns listed in its docstring, so other columns never collide with its internal ones.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
