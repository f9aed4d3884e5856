"""Structured Streaming jobs.

Each function takes a streaming DataFrame and a root folder for its checkpoint and tables, and
returns a ``DataStreamWriter``; the caller sets the trigger and starts it. When restarted on the same
root, a stream resumes from its checkpoint without data loss or duplicates.

Spark's state store is used only where a watermark bounds the state. Where a duplicate or match can
arrive arbitrarily late, previously seen rows are kept in tables partitioned by day instead: a batch
reads only the affected partitions, and the skew-safe batch operators can be reused unchanged.
"""
