"""Text corpus preparation for language-model training, from web archives to packed sequences."""

import sys

from pyspark import cloudpickle

# Pickle this package's UDFs by value so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
