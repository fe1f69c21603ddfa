"""Operators that turn raw text into training data for language models.

Each operator is a DataFrame transformation; ``jobs`` applies them to the tables in a data directory. Unless
documented otherwise, an operator treats null text as empty, returns a separate result for each duplicate row,
returns empty output for empty input, and passes other columns through, overwriting any whose name matches
an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
