"""renewlens: subscription retention analytics on Apache Spark.

The package turns raw subscription billing logs into a clean per-user,
per-day transaction table and derives audits, customer profiles, segments,
cohort retention, payment pathways and revenue reports from it.

Layout:

* ``sources``   -- reading billing logs under a declared schema, and the
  versioned table store used by the jobs.
* ``functions`` -- shared column expressions (dates, percentages, labels).
* ``operators`` -- pure, lazy ``DataFrame -> DataFrame`` transformations.
* ``plans``     -- jobs that read logs, run operators and store results.
* ``streaming`` -- Structured Streaming versions of the maintained tables.
"""

from renewlens.settings import Settings, DEFAULTS

__all__ = ["Settings", "DEFAULTS"]
