"""Streaming jobs that incrementally update output tables as files arrive.

Claims can arrive months late and none may be dropped, so no stream uses a watermark. Each job
processes the available data and returns its table, or keeps running if ``poll_seconds`` is set.
When restarted with the same output directory, it resumes from its checkpoint.
"""
