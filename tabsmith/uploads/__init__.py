"""Jobs that process uploaded files and requests in bulk.

Files arrive as rows of ``file_id``, ``line_no`` and ``line_text``, and each file has its own delimiter
and columns. Every job runs as a single query plan over all files, without looping over them or
collecting an entire file into one task, regardless of its size.
"""
