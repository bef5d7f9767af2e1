"""Market risk, factor research and tabular modelling as Spark DataFrame jobs.

Every operator takes DataFrames and returns DataFrames; heavy lifting stays in
Spark SQL expressions, window functions, shuffles and MLlib so that the same
code runs on a laptop and on a large cluster.

The package registers itself with PySpark's function serializer so that the
few Python functions run inside tasks (vectorised NumPy maps and the Student t
tail) travel by value: executors need NumPy and pandas but not this package.
"""

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
