"""encore: subscription analytics on Spark.

A library of DataFrame -> DataFrame operators and Spark jobs for the data work of a
music subscription service: loading landed files, enforcing data-quality rules,
keeping keyed tables current from streams, reading table history from change logs,
building a star schema, answering growth / renewal / listening questions, and
training and applying a churn classifier.

Subpackages:
    functions  - column helpers (strict parsing of landed text).
    sources    - readers, writers, catalog registration, file landing and listing.
    operators  - general operators (joins that survive skew, dedup, table changes,
                 ids, data quality, layout, statistics).
    plans      - the subscriber workloads composed from the operators.
    streaming  - Structured Streaming jobs (ingest, keyed upserts, running totals).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
