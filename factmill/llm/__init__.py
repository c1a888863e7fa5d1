"""Corpus preparation for language model training: web archives, cleaning, deduplication, mixing and token files.

Nothing else in the library depends on this package. Operators read only the columns listed in their docstrings, so
extra columns may have any name. Operators that reference documents by id handle ids as in
:func:`tables.deduplicate_by_id`.
"""
