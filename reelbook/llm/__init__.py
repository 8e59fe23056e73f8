"""Text corpus preparation for language model training: extraction, filtering, deduplication, tokenization and packing.

*Documents* are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise, null text is
treated as empty, null and duplicate ids are passed through, each row produces its own result, empty input produces
empty output, and other columns are never read, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
