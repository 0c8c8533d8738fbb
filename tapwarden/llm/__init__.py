"""Text corpus preprocessing for language-model training.

Every operator takes a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``.
Unless documented otherwise, all operators handle edge cases the same way:

* Null text is treated as an empty string. Texts are never truncated.
* Operators that annotate documents return one row per input row, preserving duplicates.
* Other columns are never read, so their names cannot collide with output columns. Operators that
  filter or rewrite documents pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
