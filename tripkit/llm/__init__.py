"""Preparing text corpora for language-model training: filters, deduplication, mixing, packing.

Each module holds one operator with a general interface; ``queries`` applies them with
production parameters to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions run on executors travel with their code, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
