"""Text corpus preprocessing for language model training.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Operators read only the
columns they specify, so extra columns never affect a result, regardless of their names. Invalid
UTF-8 bytes are decoded as the Unicode replacement character.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
