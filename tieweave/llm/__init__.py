"""Operators that turn raw text into training data for language models.

The rest of the library does not import this package, and it is the only one that runs Python on the executors.
"""
