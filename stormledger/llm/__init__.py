"""Text preprocessing for LLM training: extraction, filtering, deduplication, redaction, sampling and mixing,
plus embedding search and clustering.

A documents DataFrame has an integer `doc_id` column and a string `text` column. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Every input row gets its own result, including duplicates and rows with no ID. Empty input produces empty output.
- Extra columns may have any name and type. Operators that add columns overwrite those with the same
  name and pass the rest through; operators with their own output schema ignore extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only its dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
