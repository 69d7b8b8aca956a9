"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
