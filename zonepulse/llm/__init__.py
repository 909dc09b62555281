"""Prepare text corpora for language model training: extraction, filtering, deduplication, mixing and encoding.

Documents have an integer ``doc_id`` and a ``text``. Every operator processes the full text, treats null text as
empty, returns one row per input row unless documented otherwise, and returns no rows for empty input. Operators
read only their documented columns, so additional columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
