"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless an operator
documents otherwise:

- null text is treated as empty, and each document is processed by one task regardless of length;
- ``doc_id`` may be null or non-unique, and every input row is processed, including duplicates;
- an empty corpus produces an empty result with the usual schema;
- other columns are ignored, or passed through when full rows are returned. Output columns
  overwrite input columns of the same name.

Intermediate tables are written to ``spark.checkpoint.dir``. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
