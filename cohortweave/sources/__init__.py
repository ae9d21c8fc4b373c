"""Readers for a study's raw file formats, and I/O for the tables, exports and reports that jobs write."""
