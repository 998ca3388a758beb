"""Tests for the text operators. All texts, pages, labels and conversations are synthetic."""
