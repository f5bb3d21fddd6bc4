"""Cross-validated boosted trees on Spark MLlib: training, early stopping, reports, storage and scoring."""
