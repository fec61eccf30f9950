"""Operators that turn a text corpus into training data for language models.

Documents have an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Texts are processed in full, regardless of length.
- Every row produces a result, including duplicates and rows with a null id.
- Empty input produces an empty result with the usual schema.
- Other columns are never read or modified, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
