"""wardscope: Spark-native audits of how fairly city service requests are resolved.

The package is a set of lazy DataFrame-to-DataFrame functions. Operators never
collect rows to the driver; every report is a plan that the caller materialises
with an action or a write.

Layout:

* ``functions``  column expressions shared by all operators (rounding, status
  classes, text helpers, JSON parsing).
* ``sources``    typed readers for the input tables, CSV export ingest, the
  append-only ledger store.
* ``operators``  the analyses: filters, profiles, fairness scores, disparity,
  breakdowns, recommendations, ledger analytics, bulk request answering,
  data quality, models.
* ``plans``      multi-report jobs: the dashboard refresh and JSON export.
* ``streaming``  Structured Streaming versions of ingest, backlog, daily counts,
  disparity alert and ledger append.
* ``jobs``       one function per named query, taking ``(spark, data_dir)``.
"""

from wardscope.config import AuditConfig, DEFAULT_CONFIG

__all__ = ["AuditConfig", "DEFAULT_CONFIG"]
