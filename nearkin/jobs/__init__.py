"""Batch jobs that read input directories, run operators and publish results idempotently."""
