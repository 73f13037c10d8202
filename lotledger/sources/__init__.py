"""Readers and writers for input tables, the landing directory, stored tables and the merged CSV."""
