"""proofsheet: Spark batch and streaming analytics for retail liquor sales.

The library loads raw sales feeds, bulk CSV exports, zipped archives,
spreadsheet crime reports and daily stock quotes, and answers questions over
them as plain DataFrame functions that Catalyst plans and Spark executes:

* ``proofsheet.functions`` - Column helpers (date, number and text parsing).
* ``proofsheet.operators`` - reusable relational steps (latest row per key,
  size-checked lookup joins, rolling windows, running record ids, top-k).
* ``proofsheet.sources`` - readers for the raw inputs (CSV lines, archives,
  workbooks, JSON quote lines, crime text, the remote range feed).
* ``proofsheet.sinks`` - text exports, run folders and partition landing.
* ``proofsheet.plans`` - the analytic jobs, each taking DataFrames.
* ``proofsheet.streaming`` - Structured Streaming versions of the feed jobs.
* ``proofsheet.jobs`` - entry points taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming", "jobs"]
