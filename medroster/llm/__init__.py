"""Operators that prepare a text corpus for training language models.

Documents are rows with `doc_id` and `text`. Every operator follows these rules:

- Null text is treated as an empty string, and invalid UTF-8 bytes are treated as U+FFFD.
- IDs may be null or duplicated. Each row is a document, and rows with the same ID and text get the
  same result. Where order matters, IDs sort ascending with nulls last.
- Extra columns pass through, unless overwritten by an output column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
