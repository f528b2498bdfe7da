"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a writer for ``runner.start``. Spark may replay a
micro-batch after a restart, so every sink here is idempotent.
"""
