"""Models trained on bar data: two forecasting models, ticker clustering and anomaly scoring."""
