"""Jobs that incrementally update a stored table from a batch of newly loaded rows.

Each job keeps compact state tables (named ``<table>__<part>``) alongside its target table, so it never
rereads old raw rows. Both are plain Parquet, and a batch rewrites only the affected month partitions or
files. Target and state are committed in one transaction, and the jobs are idempotent: a batch can be
replayed, and an interrupted run can be restarted.
"""
