"""Web archives in WARC format, with a single globally sorted capture index."""
