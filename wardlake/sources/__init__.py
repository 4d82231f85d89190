"""I/O for source files, lakehouse tables and scratch directories."""
