"""Structured Streaming jobs, one per module.

``start`` launches a job on any source and returns the running query. The function named after the
job runs it to completion on a stored table and returns the final contents of its sink.
"""
