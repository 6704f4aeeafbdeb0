"""hamper: Spark-native ELT, star schema and analytics for an online gift-basket shop.

Layout:
  sources/    reading raw tables, catalog discovery, relational scans, sinks and the run workspace
  functions/  column expressions shared by the models (calendar parts, tag cleaning, flags)
  operators/  table contracts and conforming, data-quality checks, graph and sketch operators
  plans/      the models: staging views, marts, the monthly summary and the shop analytics
  jobs/       end-to-end jobs that write and publish: ingest, mirror, warehouse copy, refresh
  streaming/  Structured Streaming jobs over the page-view, order and refund feeds
"""

__all__ = ["session"]
