"""Operators for preparing text corpora for language-model training.

Functions that run inside Spark tasks are shipped with the tasks, so executors need only numpy and
pyarrow (and tokenizers for packing), not an installation of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
