"""Structured Streaming jobs that update stored tables as raw files arrive.

HR data can arrive months late and must still be counted, so watermarks cannot be used to expire state. Jobs
that only track which keys they have seen use Spark's state store. Jobs that need the previous version of a
row keep their state in stored tables: each micro-batch upserts the latest row per key, retracts the replaced
rows from the aggregates and adds the new ones, all in one transaction. In both cases replaying a batch is
idempotent, which gives exactly-once results.
"""
