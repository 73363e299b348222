"""Models trained on order history: forecasting, segmentation, propensity and anomaly detection."""
