"""Domain-agnostic DataFrame operators.

They expect missing numeric values to be null, not NaN, and assume that keys may be heavily skewed.
"""
