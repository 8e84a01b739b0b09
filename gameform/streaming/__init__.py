"""Incremental jobs built on Structured Streaming.

Each job processes the files that have landed since its last run and then stops. None uses a
watermark, because games and documents must be processed no matter how late they arrive.
"""
