"""Text corpus preparation for language model training.

Operators take DataFrames with a ``text`` column and, where a row identifier is needed, an integer
``doc_id``. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* each input row produces one output row, so duplicates are preserved and empty input produces
  empty output;
* extra input columns pass through, unless overwritten by an output column of the same name.

Task memory scales with the longest single text, not with partition or group size.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
