"""Readmission risk: features, train/test splits, modeling, evaluation metrics and worklists."""
