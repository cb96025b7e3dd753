"""Fitting tree ensembles for first-year oil with Spark ML."""
