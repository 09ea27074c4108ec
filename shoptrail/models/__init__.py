"""Models built on the feature store: churn, purchase, spend, segmentation and recommendations."""
