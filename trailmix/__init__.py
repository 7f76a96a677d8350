"""trailmix: check-in and geotagged-post analytics on Apache Spark.

The package is organised by layer:

- ``functions``: column expressions (great-circle distance, strict time parsing,
  tokenizing) that stay inside Spark's JVM-side code generation.
- ``sources``: readers and writers with declared schemas (Parquet and
  tab-separated text).
- ``operators``: DataFrame-to-DataFrame steps (validation, nearest city,
  session geometry, sentiment, word counts, graph algorithms).
- ``plans``: named jobs that read a folder of tables and return a report.
- ``streaming``: Structured Streaming versions of the ingest and live reports.
"""

__version__ = "0.1.0"
