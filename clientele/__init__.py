"""Customer-value analytics on Spark.

Cleans retail invoice lines, derives per-customer revenue, recency, basket and
returns features, segments customers with distributed clustering, ranks and
names the segments, and publishes membership lists and reports as tables.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Functions that run inside Spark tasks (mapInPandas, applyInPandas) are
    # shipped by value, so executors need no installed copy of this package.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError):
    pass
