"""Batch operators: storage-independent DataFrame transformations."""
