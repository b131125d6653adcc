"""Structured Streaming jobs that process files as they are added to a source table.

By default, a job processes all available data, stops and returns its output table. When restarted with
the same ``warehouse``, it resumes from its checkpoint. With ``follow``, it keeps running.
"""
