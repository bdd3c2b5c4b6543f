"""Reusable DataFrame transformations from which the jobs are composed.

Two invariants keep them scalable. A series has at most one row per day, so a window or an array
over one series is bounded by the calendar length. Any other grouping key, such as a wallet, a source or
a day, may be heavily skewed, so it is only used in aggregations and joins that can be split across tasks.
"""
