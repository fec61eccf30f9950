"""I/O for input tables, CSV files, JSON pages, output tables and scratch space."""
