"""tripwise: taxi trip and tipping analytics as composable Spark DataFrame jobs.

The package turns monthly taxi trip deliveries (typed Parquet, raw CSV text and a
legacy schema) into one conformed trip table, profiles and cleans it, labels the
city's zones by land use with a distributed point-in-polygon join, and reports how
tips, speed, activity and origin-destination flows vary by place and time of day.

Layout:

* ``functions`` - Column expressions (durations, speeds, buckets, labels, text parsing).
* ``sources``   - Readers for the raw tables, the CSV text delivery, and the sinks.
* ``operators`` - DataFrame-to-DataFrame steps (cleaning, profiling, spatial join,
  land use, tipping, traffic, flows).
* ``plans``     - Whole jobs of the form ``job(spark, root, ...)`` that read the raw
  tables under ``root`` and return a DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.2.0"
