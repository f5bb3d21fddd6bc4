"""Exploratory analysis of applicants and evaluation of external scores."""
