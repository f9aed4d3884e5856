"""Readers and writers: input tables, text exports, reports and stored tables."""
