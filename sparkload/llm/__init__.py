"""Operators that prepare text, conversations and embeddings for model training.

Each module holds one operator as functions from DataFrame to DataFrame, and
one function of (spark, tables_dir) that applies it to a whole stored table.
Nothing else in the library imports this package.

Functions that run in Spark's Python workers travel with the job by value, so
executors need PySpark, numpy and pyarrow, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
