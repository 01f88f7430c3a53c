"""terrace: lakehouse data work on Apache Spark.

Raw files, database tables and event streams become clean, report-ready
tables through composable DataFrame and Structured Streaming operators:
audited ingestion, cleansing, data-quality rules, incremental loads, change
data capture, slowly changing dimensions, star schemas, streaming enrichment
and dashboard analytics.

Packages:

* ``terrace.functions`` - Column -> Column scalar helpers (parsing, text,
  money, dates, JSON payloads, hashing).
* ``terrace.operators`` - DataFrame -> DataFrame operators (relational,
  aggregation, reshaping, windows, quality, history/CDC, governance, spatial,
  retrieval, machine learning).
* ``terrace.sources`` - reading and writing files, tables and JDBC databases.
* ``terrace.streaming`` - Structured Streaming sources, keyed merges and sinks.
* ``terrace.plans`` - the composed jobs: retail medallion, claims batch and
  streaming pipelines, document analytics.
"""

__version__ = "0.1.0"
