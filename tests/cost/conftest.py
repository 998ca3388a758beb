"""Fixture that lowers the block size limit so a small graph spans multiple blocks."""

import pytest

from tieweave.graph import blocks


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "_MOST_ARCS", 5000)
