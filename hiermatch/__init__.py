"""Spark jobs that reconcile a source hierarchy-and-measure data set against its migrated target.

The package is organised by role:

* ``sources``    reading raw tables with declared schemas, and the report / log / registry sinks
* ``functions``  column expressions (text cleanup, flag parsing, snake case, cosine)
* ``operators``  DataFrame transformations (normalizers, hierarchy closure, the ten checks,
                 numeric comparison, path melt, sheet layout inference, vector search, evaluation)
* ``plans``      whole runs built from the operators (rule selection, validation run, reports,
                 ingest, context indexing)
* ``streaming``  Structured Streaming jobs over the append-only exception log and measure rows
* ``jobs``       one function per query, taking ``(spark, data_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
