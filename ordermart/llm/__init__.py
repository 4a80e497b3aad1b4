"""Operations for preparing text corpora: filtering, de-duplication, scoring and mixing."""

import sys

from pyspark import cloudpickle

# Send this package's functions along with the tasks, so that executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
