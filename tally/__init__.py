"""tally: sales, order, CRM and event-stream analytics on Spark.

Every job is a function from DataFrames to DataFrames (``tally.plans`` and
``tally.streaming``), built from the column helpers in ``tally.functions``,
the generic operators in ``tally.operators`` and the readers and writers in
``tally.sources`` and ``tally.sinks``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run on executors (Arrow-batch codecs, per-key
# state updates) travel with their tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
