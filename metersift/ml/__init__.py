"""Supervised learning: preprocessing stages, classifiers and model validation."""
