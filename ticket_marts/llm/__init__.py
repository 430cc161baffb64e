"""Corpus preparation for LLM training: filtering, deduplication, tokenization and sharding.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`. Each documents
its own handling of null ids and duplicate rows, and all follow these conventions:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Extra columns do not affect the result. If an operator passes them through, an output column
  overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
