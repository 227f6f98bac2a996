"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, all operators follow these conventions:

- Documents have ``doc_id`` and ``text`` columns. Null text is treated as empty, and text is never truncated.
- Duplicate rows and rows with a null id get no special handling. Empty input produces an empty result.
- Extra input columns are allowed. Any that share a name with an output column are overwritten.
"""
