"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface and the thin job ``(spark, tables_dir)``
that applies it to a whole table. Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to the executors by value, so the executors' Python needs
# only numpy, pandas, pyarrow and xxhash and not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
