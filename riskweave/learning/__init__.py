"""Learners, feature selection, tuning and cross-validation."""
