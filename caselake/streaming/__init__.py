"""Structured Streaming jobs that update tables as files arrive.

Each job returns a started query. By default it processes the available data and stops, to be rerun by a
scheduler; with an ``interval`` it keeps running. All jobs resume from their checkpoint directory, and
replaying a micro-batch after a failure is idempotent. Late data is never dropped.
"""
