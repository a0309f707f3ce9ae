"""Text preprocessing operators for language model training: filtering, deduplication, tokenization and search.

All operators process each text without truncation and return no rows for empty input. Each operator documents how it
handles nulls, ties, duplicate rows and extra columns. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
