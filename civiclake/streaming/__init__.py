"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output directory and returns a ``DataStreamWriter``. The
caller sets the trigger and starts the query. Writes are idempotent: outputs are keyed by micro-batch
ID, so a batch that is retried after a restart overwrites its own output without creating duplicates.
"""
