"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Each job is a :class:`~snapmart.streaming.jobs.StreamJob` whose result is independent of micro-batch
boundaries and restarts. The jobs avoid watermarks, which would drop late data, especially after a
single future-dated event caused by clock skew.
"""
