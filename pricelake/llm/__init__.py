"""Operators that prepare text for training language models: cleaning, near-duplicate
detection, classification, decontamination, archives and token files.

Each module holds one operator with a general interface over DataFrames; ``queries`` applies
them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the code of these operators with them, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
