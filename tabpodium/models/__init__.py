"""Classifier training, tuning, explanation and persistence."""
