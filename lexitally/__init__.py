"""lexitally: word counting, routing and relaying of text tables and streams on Spark.

The library is a set of ``DataFrame -> DataFrame`` transforms (``operators``), column
expressions (``functions``), readers (``sources``), writers (``sinks``), stateful
streaming jobs (``streaming``) and whole jobs over a folder of tables (``plans``).
Every transform works on batch frames; the ones that make sense on streams work on
streaming frames as well.

The few steps that run Python on executors (stream state, per-partition printing) ship
their code with the task, so executors need PySpark but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
