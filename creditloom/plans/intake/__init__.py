"""Ingestion and validation of source data before feature engineering."""
