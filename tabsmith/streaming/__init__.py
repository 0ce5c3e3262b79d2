"""Preprocessing, prediction and monitoring on file streams, with exactly-once semantics across restarts."""
