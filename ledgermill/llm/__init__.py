"""Text corpus preprocessing for language model training.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Operators read only the columns they
require, so extra columns never cause conflicts, regardless of name. Null text is treated as an
empty string, and invalid UTF-8 bytes as U+FFFD.

Multi-pass operators take a ``Scratch``. They run their jobs eagerly, delete intermediate tables,
and leave only the data backing the returned DataFrame in the scratch directory.
"""
