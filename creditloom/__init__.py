"""Credit-risk feature engineering and default scoring on Apache Spark."""

__version__ = "0.2.0"
