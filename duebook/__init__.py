"""Accounts-receivable analytics on Spark: ingest, aging, KPIs, risk scoring and revenue forecasts."""

__version__ = "0.1.0"
