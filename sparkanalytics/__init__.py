"""sparkanalytics: batch and streaming analytics on Spark DataFrames.

Four kinds of data work, each built from built-in Spark SQL expressions:

* text: raw and cleaned word frequencies, stop lists, ranked top-k reports;
* graph: common friends on a directed friend graph, pair statistics, recommendations;
* clustering: reproducible k-means from given seeds, with the history of every pass;
* keyed tables: a wide-column table (one map column per family) with bulk puts,
  row deletes, lookups, schema changes and point-in-time reconstruction.

``sparkanalytics.plans`` holds ready-made queries over a folder of Parquet tables,
``sparkanalytics.operators`` the reusable DataFrame-in, DataFrame-out operators,
``sparkanalytics.sources`` readers and writers, ``sparkanalytics.functions`` column
expressions and ``sparkanalytics.streaming`` the Structured Streaming jobs.
"""

__version__ = "0.1.0"
