"""Utilities for scalable query plans: skew handling, ordering within large groups and lineage truncation."""
