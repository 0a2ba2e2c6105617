"""Models trained on trip data: duration, tips, demand forecasting, zone clustering and anomaly detection."""
