"""Tieweave: PySpark graph analytics for user connections and their strength."""

__version__ = "0.1.0"
