"""Preparing text corpora for training language models.

Each module is one operator on a DataFrame of documents (or vectors);
``queries`` applies them to whole tables. Nothing else in the package depends on
this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the tasks, so executors need
# Spark and the installed libraries, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
