"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with the columns ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- ``doc_id`` may be null or duplicated. Each input row gets its own result.
- Extra columns pass through regardless of their names, except that an output column overwrites an
  input column of the same name.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written to shared storage, so completed steps survive executor loss.
"""
