"""Data I/O: table schemas, CSV exports, output tables and scratch storage."""
