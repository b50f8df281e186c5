"""Operators that turn a text corpus into training data for language models.

Each takes ``documents``: a DataFrame with ``doc_id`` (long) and ``text`` columns, plus ``lang`` or ``source``
where required. The following rules apply to all operators; see each docstring for specific edge cases.

- Rows with a null ``doc_id`` cannot be referenced, so they are ignored and excluded from all results.
- Null text is treated as an empty string. Texts are always processed in full, regardless of length.
- Empty input produces an empty result with the usual schema.
- Extra columns are never read, regardless of name, except for ``topic`` when used for mixing. Operators
  that return documents pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors need numpy, pandas and Arrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
