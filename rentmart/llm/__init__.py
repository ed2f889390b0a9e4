"""Text preprocessing for language model training: filtering, deduplication, privacy, formatting and packing.

The rest of the library does not depend on this package. Unless documented otherwise, each operator reads only the
``doc_id`` and ``text`` columns, treats null text as an empty string, and returns no rows for empty input. Operators
that return their input rows pass all other columns through, regardless of their names.
"""
