"""Text preprocessing for language model training: filtering, deduplication, scrubbing, counting and mixing.

Operators take documents with the columns ``doc_id`` and ``text``. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- rows with a null ``doc_id`` are excluded from all results;
- empty input produces an empty result with the usual schema;
- duplicate rows each get the same result;
- extra columns are ignored regardless of name, and functions that return documents pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
