"""Structured Streaming jobs that update tables incrementally.

Most jobs apply the batch operators to each micro-batch and merge the result into a table. Late
changes must never be dropped, so a watermark cannot bound the state store. Batch operators can
also split a hot key, which stateful operators cannot. Every merge is idempotent, so restarting
in the middle of a batch is safe.

Each ``start_`` function returns the running query. By default it processes the available data
and terminates; with a trigger interval such as ``"30 seconds"`` it runs until stopped.
"""
