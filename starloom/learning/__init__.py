"""Models trained on order lines: risk, price imputation, demand, segmentation and anomaly detection."""
