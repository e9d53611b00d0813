"""Structured Streaming jobs.

Each job processes all available input and then stops, so it can run on any schedule.
Progress is tracked in the job's checkpoint. Writes are keyed by micro-batch, which makes them
idempotent when a batch is replayed after a failure.
"""
