"""Operators that turn a web crawl into training text: archives, filters, deduplication and mixing.

No other part of the library imports this package. See :mod:`snapmart.llm.documents` for how the
operators handle ids, duplicate rows and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need NumPy and Arrow installed, but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
