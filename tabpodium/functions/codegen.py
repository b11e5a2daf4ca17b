"""Helpers that keep plans with one expression per column fast to optimize and execute.

Whole-stage codegen fuses a stage into one Java method, and the JVM does not JIT-compile methods
above a size limit. A few dozen columns can exceed it, making the stage several times slower.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator to split the generated code.

    Downstream operators get their own method, so a long stage can stay fused. This also blocks
    predicate pushdown: a filter on a prediction would otherwise be rewritten in terms of every
    input, and Spark would infer a constraint from it for every subset of the inputs.
    """
    return df.selectExpr("inline_outer(array(struct(*)))")
