"""Operators that turn a raw text corpus into training data: filtering, deduplication, mixing and sharding.

A documents table has an integer ``doc_id`` column and a ``text`` column. Unless an operator documents otherwise,
each row is a separate document, even if it is a duplicate; null text is treated as empty; null ids sort last;
and extra columns are ignored or passed through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
