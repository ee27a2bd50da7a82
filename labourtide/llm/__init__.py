"""Operators that prepare text corpora for training language models. See ``README.md`` in this directory."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
