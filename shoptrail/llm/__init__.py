"""Text corpus preparation for language-model training, from web archives to packed sequences.

Nothing else in the library imports this package. See :mod:`shoptrail.llm.documents` for the
input contract shared by all of its operators.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
