"""PII detection and redaction using only SQL expressions, in a single pass with no shuffle.

``candidates`` defines strict patterns, whose matches are always accepted, and loose patterns that generate additional,
overlapping candidate spans. ``boosting`` fits trees on the ``features`` of a span's format and context and compiles
them to SQL. ``detector`` calibrates a threshold for each PII kind and combines these steps. ``examples`` generates
synthetic training data for when no labelled text is available.
"""
