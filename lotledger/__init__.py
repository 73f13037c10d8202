"""Spark jobs for periodic snapshots of auction and fixed-price licence-plate listings.

Saved pages are parsed into CSV captures and loaded into a single typed history table, which feeds
the reports, streaming jobs and models. See the README for an overview of the packages.
"""

__version__ = "0.1.0"
