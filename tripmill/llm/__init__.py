"""Text preprocessing for language-model training: filtering, deduplication, decontamination, formatting and packing.

Operators take and return DataFrames. A *document* is a row with an integer ``doc_id`` and a ``text``. Unless
an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- empty input produces an empty result with the usual schema;
- other columns are never read, and are overwritten if they share a name with an output column.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
