"""Structured Streaming jobs that keep tables up to date between daily batch loads.

Accounting corrections can arrive months later, so these streams use no watermark and never drop late data.
As a result, state is unbounded; run them with the RocksDB state store (see ``duebook.session``).
"""
