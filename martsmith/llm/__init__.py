"""Corpus preprocessing for language model training: scoring, deduplication, redaction, tokenization and batching.

Operators take a DataFrame with a ``text`` column, plus a bigint ``doc_id`` if documents need to reference each other.
All operators follow these conventions:

- Null text is treated as empty. Long texts are never truncated.
- Other columns pass through, unless an output column of the same name overwrites them.
- Ids may be null or duplicated. Null ids sort last.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
