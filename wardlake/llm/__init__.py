"""Operators that prepare a text corpus for training language models.

They take *documents*: any DataFrame with an integer `doc_id` and a string `text`. Unless an
operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- rows with a null ID are processed normally and keep their null ID;
- rows that share an ID are assumed to be duplicates, and each produces its own output row;
- other columns are ignored regardless of name; when full rows are returned, an output column
  replaces any input column of the same name;
- empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
