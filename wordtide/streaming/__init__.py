"""Structured Streaming jobs.

Each job takes a streaming DataFrame, its sinks and a :class:`~wordtide.streaming.run.StreamRun`, then starts
and returns the query. When restarted with the same checkpoint, it resumes where it stopped.
"""
