"""Prepare text corpora for language model training: filter, deduplicate, mix, pack and shard.

Operators take a DataFrame of documents with an integer `doc_id`, a `text` column and, where
relevant, a `source` column. All operators follow these conventions:

- Extra columns, regardless of name, are ignored by functions that return a report and passed
  through unchanged by functions that return documents.
- Reports have one row per input row, including duplicate rows and null IDs. Empty input produces
  an empty result.
- Null text is treated as an empty string, and a null source is treated as a distinct source.
- Words are delimited by ASCII whitespace. Texts are never truncated, regardless of length.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
