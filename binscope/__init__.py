"""binscope: what predicts a yes/no outcome in a large table, as Spark jobs.

Functions this package hands to Python workers (``mapInPandas`` reducers and
parsers) are pickled by value, so executors need not have the package
installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
