"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless documented otherwise, an
operator treats null text as empty, returns one row per input row (including duplicates), and passes
other columns through. An output column overwrites an input column of the same name.
Texts are never truncated, regardless of length.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
