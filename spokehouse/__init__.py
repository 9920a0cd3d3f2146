"""PySpark data warehouse jobs for a bike-share operator."""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors can run the few Python helpers used in tasks
# without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
