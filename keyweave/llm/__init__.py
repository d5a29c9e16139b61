"""Training data preparation for language models: archives, filtering, deduplication, mixing, packing and search.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers by value so they ship with each task and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
