"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``; web pages have ``page_id``, ``url``
and ``html`` columns. Every operator treats null text as empty, returns one result per input row,
and overwrites any input column with the same name as one of its output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
