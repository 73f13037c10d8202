"""Listing extraction and health checks for saved web pages."""
