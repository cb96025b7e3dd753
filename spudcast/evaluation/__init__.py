"""Run comparison, model scoring and error metrics."""
