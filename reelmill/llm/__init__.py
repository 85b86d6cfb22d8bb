"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame of documents with a long ``doc_id`` and a string ``text``. Unless its docstring
says otherwise:

* Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Input text is never truncated.
* Other columns are ignored, regardless of name. Operators that return documents pass them through unchanged.
* Empty input produces an empty result with the usual schema.
* Intermediate results that must be computed only once are materialized under ``spark.checkpoint.dir``.
"""
