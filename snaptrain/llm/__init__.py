"""Text corpus preparation for LLM training: extraction, filtering, deduplication and mixing.

Operators take a DataFrame and return it with result columns added. An input column with the same
name as a result column is overwritten; all other columns pass through, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
