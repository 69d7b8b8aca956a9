"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and an output path, and returns the running
query. With ``every=None``, the query processes all available input and stops. Otherwise, ``every`` is
the trigger interval in seconds and the query runs until stopped. A query restarted with the same
output path resumes from its checkpoint.
"""
