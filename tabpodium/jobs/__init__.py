"""Predefined jobs for the sea passenger tables.

Each job takes a Spark session and the input table directory, and returns its result. Jobs that
write data also take an output directory, which defaults to a new one in ``spark.checkpoint.dir``.
Where a result can be reproduced exactly, the matching ``*_sql`` module has a DuckDB reference query.
"""
