"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. All operators follow these conventions:

- A documents table has an integer ``doc_id`` and a ``text`` column. Other columns may have any
  name; they are ignored, or passed through unchanged by operators that return documents.
- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Empty input produces empty output.
- Texts are never truncated, regardless of length.
- Intermediate results are stored under ``spark.checkpoint.dir``, and all sampling and salting is
  based on hashes of the data, so task retries are deterministic.

Each operator documents how it handles null and duplicate ids.
"""
