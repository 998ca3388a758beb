"""Procedures that build, rewrite and export stored tables. Each is safe to interrupt at any point and rerun."""
