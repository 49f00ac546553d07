"""I/O for input sheets, CSV files, stored tables and scratch storage."""
