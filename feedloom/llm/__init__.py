"""Operators that turn raw documents, pages and conversations into training data for language models.

Nothing else in feedloom depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party packages but not feedloom itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
