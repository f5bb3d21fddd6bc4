"""Label encoding, imputation and feature reports for loan applications."""
