"""Operators that turn raw text and web pages into a training corpus for language models.

All operators follow the same conventions. Documents have an integer `doc_id` and a `text` column.
Together they form a composite key, so null and duplicate ids are safe. Passthrough columns may
have any name, but are overwritten by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
