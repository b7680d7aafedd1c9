"""Operators that prepare text corpora for training language models.

Unless documented otherwise, operators follow these conventions:

* An operator that adds columns returns one row per input row, duplicates included, and preserves all other
  columns. An input column with the same name as an output column is overwritten.
* Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD. Texts are never truncated.
* An empty input produces an empty result with the usual schema.
* Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
