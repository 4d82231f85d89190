"""Data validation, cost anomaly detection and source system audits."""
