"""Readers for raw tables and writers for results, on any file system that Spark supports."""
