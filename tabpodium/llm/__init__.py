"""Operators that turn a table of documents into training data for language models.

Each module implements one operator as Spark jobs. ``dataflow`` contains their shared utilities,
``kernels`` the NumPy code that runs inside their tasks, and ``queries`` applies each operator to a
folder of tables with its production parameters.

All operators read an integer ``doc_id`` and a ``text`` column, and follow these rules:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result, regardless of their names.
- Operators that evaluate each text independently return a result for every row, including
  duplicates and rows with a null ID. Operators keyed by ID drop null IDs and deduplicate by ID,
  keeping the row with the lexicographically greatest text. Each operator documents which applies.
"""
