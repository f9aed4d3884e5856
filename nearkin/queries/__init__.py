"""Predefined queries over a folder of input tables, each a function of ``(spark, data_dir)``.

A query that runs a batch or streaming job returns its published output. The output is stored in ``output_dir``
or, by default, in a scratch folder that is deleted when the application exits.
Where a query can be expressed in SQL, a sibling ``*_sql`` module provides a brute-force DuckDB
reference implementation, and the tests compare the two.
"""
