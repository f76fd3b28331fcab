"""Training, persistence and inference for anomaly models."""
