"""Structured Streaming jobs: the quote topic, the price board and file arrivals.

Every job is checkpointed and writes either through Spark's exactly-once
file sink or through ``foreachBatch`` into folders keyed by batch id (a
replayed batch overwrites its own folder), so a restart from the checkpoint
neither repeats nor loses rows.
"""
