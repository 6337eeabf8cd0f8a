"""Reporting layer: a date dimension, sixty filter-aware measures, and the pages built from them."""
