"""Preparing text corpora for language-model training: filters, near-duplicates, mixing, sharding, token files."""

import sys

from pyspark import cloudpickle

# Tasks carry the functions of this package with them, so executors need only the libraries that it uses.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
