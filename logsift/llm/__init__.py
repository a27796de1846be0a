"""Steps that prepare a text corpus for training language models.

Each module holds one operator, its general interface first and, last, the
function that applies it to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors take this package's code along, so workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
