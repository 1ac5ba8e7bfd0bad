"""Structured Streaming jobs.

Each job stores its checkpoint and tables in its own folder. ``job.writer(stream)`` returns a
``DataStreamWriter``, so the caller can choose the trigger and start the query.
"""
