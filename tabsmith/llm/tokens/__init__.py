"""Tokenization and token storage: byte-level BPE and binary shards with a perfect-hash index.

An ``ids`` column always stores token ids as a single binary value of little-endian unsigned 32-bit
integers. Use ``numpy.frombuffer(ids, "<u4")`` for a zero-copy read.
"""

ID_TYPE = "<u4"
