"""rackwatch: server-telemetry monitoring on Spark.

Parses keyed JSON readings against a fixed schema, quarantines the ones that
fail validation, computes sliding-window statistics per server and per rack,
and turns threshold breaches into incident events (confirmation, hysteresis,
one notification per episode, timeouts).  Every job is a DataFrame-to-DataFrame
function, so the same code runs over a table or a Structured Streaming source.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (stream state, pandas groups) are
# shipped with their code, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["config"]
