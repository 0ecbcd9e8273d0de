"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, each returns one row per input row, preserving the input columns and adding
its output columns. An output column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
