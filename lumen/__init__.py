"""lumen: analytics jobs and reusable DataFrame operators on Apache Spark.

The package is organised by role:

- ``lumen.sources``   readers, writers, raw-feed parsers, the cell store and the message log
- ``lumen.functions`` Column expressions (text, dates, numbers)
- ``lumen.operators`` DataFrame -> DataFrame operators (cleaning, joins, statistics,
  reshaping, windows, ordering, text analytics, document extraction)
- ``lumen.ml``        feature preparation, models, neighbours, clustering and evaluation
- ``lumen.streaming`` Structured Streaming operators and exactly-once sinks
- ``lumen.plans``     end-to-end jobs over named tables; each takes ``(spark, data_dir)``

Every operator is a plain function usable with ``DataFrame.transform``.
"""

__version__ = "0.1.0"
