"""Operators that prepare a text corpus for training language models.

Each module holds one operator over DataFrames of documents (or embeddings)
and the named job that applies it to the stored tables of a folder.  The jobs
take ``(spark, root)`` like those of ``linkhoard.plans``.

Helpers that run inside Spark tasks are shipped to the workers by value, so
executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
