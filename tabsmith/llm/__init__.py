"""Text corpus preprocessing for language-model training: filtering, deduplication, search and encoding.

Operators read only the specified columns, so other input columns never collide with internal ones.
Reports use ``doc_id`` as the id column; the ``drop_*`` functions preserve their input columns.
Nothing outside this package depends on it.
"""
