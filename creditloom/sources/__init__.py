"""Source table readers and CSV import/export for external systems."""
