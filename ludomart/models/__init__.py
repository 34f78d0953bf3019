"""Statistical models of players, battles and revenue.

Spark builds the features and does all work that scales with the number of events, players or distinct
client-supplied names. Only a fixed number of coefficients is ever collected to the driver.
"""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
