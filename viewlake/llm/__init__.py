"""Operators for preparing LLM training data: filtering, deduplication, mixing and tokenization.

The rest of the library does not depend on this package. Its functions are pickled by value, so
executors need its third-party dependencies installed but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
