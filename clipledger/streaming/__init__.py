"""Structured Streaming jobs that incrementally update stored tables.

No job sets a watermark, so late data is never dropped and a table's final state is independent of
arrival order, micro-batch boundaries and restarts.
"""
