"""Structured Streaming jobs over the change feed, raw sales and export lines.

Jobs that follow the latest state of a transaction reduce each micro-batch to
one row per key and write it to a keyed sink.  Its folders merge with the same
max or min, so no state is kept between batches and replaying a batch after a
failure changes nothing.  Dashboards (daily revenue, customer 360, monthly
summary) are read from those sinks.  The other jobs (de-duplication,
quarantine, export ingestion) use Spark's exactly-once file sink.
"""
