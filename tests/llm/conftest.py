"""Sample corpus fixture for the LLM tests."""

from __future__ import annotations

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus(sample_tables: Path) -> str:
    return str(sample_tables / "sf0.01")
