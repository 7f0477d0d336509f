"""sparkmart: business analytics for marketplace data on Apache Spark.

Layers:

* ``functions`` – column expressions (day and money parsing, safe ratios,
  display formats, tokenisers) that stay inside Spark's code generation.
* ``sources``   – readers for the raw tables, uploaded files and databases,
  plus the sinks that write results back.
* ``operators`` – reusable DataFrame -> DataFrame building blocks
  (effective orders, metric aggregation, profiling, binning, models, series).
* ``plans``     – named jobs that read a data folder and return a result
  DataFrame; each is a function of ``(spark, data_dir)``.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions this package ships to Python workers (pandas UDFs, grouped map
# functions) are serialised by value, so executors run them without an
# installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
