"""lakewright: Spark jobs that turn operational data into analysis-ready tables.

Three families of jobs live here:

* a retail star schema rebuilt daily from raw landed tables,
* a billing change-data-capture flow (clean exports, land change streams in a
  Parquet lake, keep current state, load marts),
* an object-detection service expressed as table jobs (admit uploads, decode
  images, suppress overlapping boxes, label them, publish task state).

Everything is plain DataFrame / Structured Streaming code.  ``sources`` reads
and writes, ``functions`` holds column expressions, ``operators`` holds
DataFrame-to-DataFrame transforms, ``streaming`` holds the long-running jobs
and ``plans`` wires them into named jobs over a folder of tables.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run on executors (Arrow batch jobs) are shipped by value, so
# the package works on workers that do not have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
