"""Operators that prepare text corpora for training language models.

Documents are rows with a `text` column and, for operators that compare rows, an integer `doc_id`.
Operators that add columns overwrite existing columns of the same name and pass all others through.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
