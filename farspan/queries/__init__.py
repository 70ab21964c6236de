"""Predefined queries over a folder of tables, each a function of ``(spark, folder)``.

They also serve as usage examples for the operators. Where a result can be expressed in plain SQL,
a DuckDB reference query is defined next to the function, and the tests compare the two.
"""
