"""Operations that prepare web text for training language models.

Each module holds one operator over DataFrames; :mod:`ratinglab.llm.jobs`
applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions go to the executors with their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
