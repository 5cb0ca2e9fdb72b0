"""I/O for tables, CSV directories, result files, saved models and working directories."""
