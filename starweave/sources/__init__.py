"""I/O for text exports, stored tables, result files and scratch storage."""
