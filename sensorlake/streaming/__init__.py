"""Structured Streaming forms of the jobs; see :mod:`sensorlake.streaming.jobs`."""
