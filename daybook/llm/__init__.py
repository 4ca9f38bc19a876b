"""Text preprocessing for LLM training. No other part of the library imports this package."""

import sys

from pyspark import cloudpickle

# Pickle these operators by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
