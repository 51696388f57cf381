"""Hyperparameter tuning with cross-validation."""
