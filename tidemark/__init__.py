"""tidemark: turn recurring full snapshots into an incremental, first-seen history on Spark.

Modules:

- ``sources``   reading deliveries: object listings, ZIP archives, strict CSV, feed config.
- ``functions`` column expressions: archive names, snapshot dates, sizes, column names.
- ``operators`` DataFrame-to-DataFrame operators: deltas, history, ledger, publishing,
                register analytics and operational-event rules.
- ``plans``     jobs that compose operators with side effects (ingest, backfill, catch-up),
                plus one job per published query taking ``(spark, tables_dir)``.
- ``streaming`` Structured Streaming versions of the event jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
