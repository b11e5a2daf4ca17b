"""Row-level transformations, written as Spark SQL expressions.

A table may have hundreds of columns, each with its own expression. A SQL string reaches the JVM
in one call, whereas building the same tree from ``Column`` objects costs a round trip per node.
"""
