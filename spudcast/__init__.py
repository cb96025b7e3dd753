"""First-year oil forecasting on Spark: from raw well reports to trained models and answers."""

__version__ = "0.1.0"
