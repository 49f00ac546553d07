"""Revenue forecasts and their evaluation.

The features are few and discrete, so Spark first aggregates the rows into totals per feature combination.
The number of combinations does not grow with the data, and models are fitted on these totals inside tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle the fitting helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
