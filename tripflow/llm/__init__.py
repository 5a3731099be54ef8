"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents or vectors;
:mod:`tripflow.llm.reports` applies them to a folder of tables.  Nothing else
in the library imports this package.

Functions that run in Python workers travel there by value, so executors need
the third-party libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
