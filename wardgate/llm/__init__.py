"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``, and all of them
handle edge cases the same way:

* Null text is treated as an empty string, and text of any length is processed without truncation.
* Reports have one row per input row, so empty input produces an empty report.
* Rows with the same id and text count as one document and get the same result. Rows that share only an id
  are different documents.
* Where order matters, documents are sorted by id (nulls last) and then by a hash of the text.
* Other columns are never read, regardless of their names. Operators that return the documents themselves
  pass these columns through.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it ships with each task; executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
