"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise, an operator
returns every input row with additional columns and follows these conventions:

* Null text is treated as empty, and text is never truncated.
* Other columns pass through unchanged, including nulls. Output columns overwrite columns of the same name.
* Rows with the same id and text are treated as one document and all receive the same result.
* Rows that share an id but differ in text are separate documents, ordered by a hash of the text.
* Null ids sort last.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
