"""A Spark sales warehouse: CRM and ERP extracts to bronze, silver and gold.

Subpackages:

* ``functions`` - Column rules: text normalisation, code decoding, date parsing,
  amount repair.
* ``operators`` - DataFrame operators: newest row per key, validity ranges,
  gap-free surrogate keys, text-key joins, data-quality checks, basket mining.
* ``sources`` - reading the extracts, CSV and raw-line ingest, the versioned
  table store with its run log.
* ``plans`` - the warehouse itself: silver and gold tables, quality checks,
  business reports, loads and merges.
* ``streaming`` - Structured Streaming jobs for sales lines and landed files.
* ``jobs`` - one entry point per warehouse job, taking ``(spark, extracts_dir)``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs", "session"]
