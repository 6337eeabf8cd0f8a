"""Scheduled jobs: warehouse setup, ingestion, training, scoring and report refresh.

Each job takes its run time as an argument, can be rerun after a failure, and returns a small summary
read back from its output.
"""
