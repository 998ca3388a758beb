"""Correctness and data movement tests for graph jobs partitioned across multiple tasks."""
