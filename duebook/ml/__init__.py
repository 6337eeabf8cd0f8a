"""Models for overdue classification, revenue forecasting and anomaly detection."""
