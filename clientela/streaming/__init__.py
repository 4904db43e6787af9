"""Structured Streaming jobs: snapshot ingestion, change-feed merge and live monthly figures.

Each job reads a file stream and merges every micro-batch from ``foreachBatch``.
Writes are keyed by the batch id (a replayed batch rewrites its own output), so
after a failure the query resumes from its checkpoint without losing or
doubling rows.
"""
