"""Modelling plans: feature matrices, cross-validation and predictions."""
