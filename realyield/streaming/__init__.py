"""Structured Streaming jobs that update tables incrementally as data arrives.

The jobs share merge logic with the batch loaders and use event time only. Results are therefore independent
of micro-batch boundaries, read order and restarts, and late rows are never dropped.
"""
