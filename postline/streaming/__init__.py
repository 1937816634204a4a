"""Structured Streaming jobs. Each builds on the batch operators, keeps its progress in a
checkpoint folder, and writes through idempotent sinks (file sinks, or versioned and per-batch
partitions from `foreachBatch`), so a restart neither repeats nor loses input."""

import sys

from pyspark import cloudpickle

# Functions that keep state run inside tasks; they travel with the tasks, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
