"""Model and forecast scenario names used in storage and reporting."""

MODELS = CLASSIFIER, FORECASTER, DETECTOR = (
    "overdue_classifier",
    "revenue_forecaster",
    "anomaly_detector",
)

SCENARIOS = BASE, STRESS, UPSIDE = "Base", "Stress", "Upside"
