"""tillroll: retail transaction analytics as Spark DataFrame jobs.

The package audits, cleans and enriches a table of shop transactions and
answers the usual business questions over it (category, demographic, shift
and price-tier performance, monthly growth, customer value, RFM
segmentation, cohort retention, category affinity, daily anomalies and
dashboard views).  It also applies a change feed of corrections and voids,
ingests raw CSV store exports and keeps the main tables current with
Structured Streaming.

Layout:

* ``sources``   - declared schemas and readers for the input tables.
* ``functions`` - column expressions shared by the operators (money
  rounding, bands, calendar labels).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - whole jobs wired to a folder of tables, and the SQL that
  states what each job returns.
* ``streaming`` - Structured Streaming versions of the feed and export jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
