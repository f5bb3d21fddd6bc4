"""Features and reports built from the credit history tables."""
