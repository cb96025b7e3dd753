"""Jobs and analyses as functions that take a SparkSession and data folder and return a DataFrame.

The folder holds one ``<table>.parquet`` per table and is treated as read-only. Job output goes to a
temporary directory that lasts until the process exits; to keep it, call the job with your own
output paths.
"""
