"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

They take DataFrames with ``doc_id`` and ``text`` columns and follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* Empty input produces an empty result with the usual schema.
* An operator that *adds* columns overwrites those with the same name and preserves the rest. Any other operator
  reads only the columns it documents. Extra input columns therefore never collide with output or temporary columns.

Each operator documents how it handles ties, duplicate rows and null ids.
"""
