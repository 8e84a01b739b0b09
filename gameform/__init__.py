"""Baseball game forecasting on Spark: ingestion, rolling form, model training and forecasts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the NumPy helpers are serialized with the tasks that use them, and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
