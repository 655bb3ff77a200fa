"""feedlens: news-feed, text and line-stream analytics on Spark.

Every public function takes and returns Spark DataFrames or Columns; nothing
collects data to the driver.  Sub-packages:

- ``sources``   read raw tables: fetch logs, line dumps, HTTP fetches, RSS payloads
- ``functions`` column expressions: splitting, trimming, dates, URLs, JSON
- ``operators`` table operators: filters, aggregates, ranking, lookups, annotation
- ``plans``     end-to-end jobs, each a function of ``(spark, base_dir)``
- ``streaming`` Structured Streaming jobs with checkpointed, idempotent sinks
"""

__version__ = "0.1.0"
