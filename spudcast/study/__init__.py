"""Exploratory analysis of the distribution and drivers of first-year oil."""
