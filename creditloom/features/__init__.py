"""Credit features: one module per source table, plus the feature matrix that joins them."""
