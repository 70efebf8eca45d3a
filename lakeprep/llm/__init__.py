"""Preparing text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions and, at its
end, the job that applies it to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Python functions travel to the workers with their code, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
