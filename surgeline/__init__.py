"""surgeline: trend detection over social posts, written as Spark DataFrame jobs.

Posts are validated, deduplicated and enriched with their hashtags and
mentions; keywords are counted, scored and ranked in five-minute event-time
windows; users follow tags; and the leading trends of each window become
per-user alerts kept in an inbox.  Every job is a DataFrame -> DataFrame
function (``operators``, ``functions``), wired into whole queries in
``plans`` and into continuous, checkpointed jobs in ``streaming``.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (pandas state and summary helpers)
# travel with the tasks by value, so executors need not have this package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["config"]
