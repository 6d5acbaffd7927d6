"""Operators that prepare a text corpus for training language models.

They take DataFrames with a ``text`` column, plus a ``doc_id`` column for operators that compare documents.
This package is pickled by value and shipped with each task, so executors only need the third-party dependencies.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
