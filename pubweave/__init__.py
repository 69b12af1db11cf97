"""pubweave: publication-record integration and enrichment on Apache Spark.

The library turns a department's publication exports, fetched API responses and
model-enrichment logs into one deduplicated master table, keyword tables and
dashboard reports.  Every operator is a ``DataFrame -> DataFrame`` or
``Column -> Column`` function; jobs that read a folder of tables live in
``pubweave.plans`` and ``pubweave.streaming``.
"""

__version__ = "0.1.0"
