"""Operators that prepare a text corpus for training a language model.

They share these conventions:

- The ``id`` and ``text`` arguments name the input columns. An operator that annotates documents
  adds one column, ``output``, replacing any existing column of that name. It preserves all other
  columns regardless of name and returns one row per input row, so empty input gives empty output.
- Offsets are zero-based code point positions, and end offsets are exclusive.
- Results are deterministic and do not depend on row order, partitioning or task retries.
"""
