"""Batch jobs that orchestrate the read, transform and publish steps."""
