"""Text preprocessing for LLM training: filtering, deduplication, PII handling and data mixing.

Every operator takes *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``.
Unless an operator documents otherwise:

- Null text is treated as an empty string, and long texts are never truncated.
- A null or duplicate ``doc_id`` is passed through unchanged. Rows with the same id and text are
  treated as copies of a single document.
- Extra columns never affect the result, regardless of their names. Reports omit them, and operators
  that return documents preserve them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
