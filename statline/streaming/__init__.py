"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Scrapes can arrive months late and must still be counted, so no stream sets a watermark. Results
are independent of arrival order and micro-batch boundaries.
"""
