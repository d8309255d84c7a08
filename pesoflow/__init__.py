"""pesoflow: retail-banking data jobs as Spark DataFrame and Structured Streaming operators.

Subpackages:
  sources    reading feed lines and tables, versioned Parquet tables, sinks
  functions  Column expressions for trimming, CSV cells, numbers, dates and money
  operators  DataFrame -> DataFrame operators (cleansing, analytics, views, ledger, events, audit)
  plans      whole jobs and named queries over a folder of input tables
  streaming  Structured Streaming forms of the event and ledger jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
