"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and a directory for its checkpoint and tables,
and returns the running query. Restarting on the same directory resumes from the checkpoint with
exactly-once semantics. Without ``every``, the query processes all available data and stops; with a
trigger interval such as ``"1 minute"``, it keeps running.
"""
