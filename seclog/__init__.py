"""Security-log analytics on Spark: stage, land, curate, report, summarise and classify."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
