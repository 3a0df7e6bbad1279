"""Models for relationship managers: churn risk, segmentation, forecasts and recommendations."""
