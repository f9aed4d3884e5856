"""Exact similarity joins that compare only rows that share a blocking key."""
