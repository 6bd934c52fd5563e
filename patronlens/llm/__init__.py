"""Operators that turn raw documents and web pages into training data for language models.

Unless documented otherwise, operators read only ``doc_id`` and ``text``, so other columns may have any name and
contain nulls. Reports return one row per input row, and filters return the retained rows with all their columns.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so executors can run their functions without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
