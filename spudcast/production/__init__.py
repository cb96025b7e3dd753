"""Cleaning, auditing and per-well aggregation of monthly production reports."""
