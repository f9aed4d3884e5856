"""Operators that turn a crawl into training data for language models.

They take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* Null text is treated as an empty string, and empty input produces an empty result.
* Text is never truncated, regardless of length.
* Row-level operators return every input row, including duplicates, with all its columns.
  Output columns are added and overwrite input columns of the same name. Names starting with an
  underscore are reserved for temporary columns, so input columns with such names may be dropped.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
