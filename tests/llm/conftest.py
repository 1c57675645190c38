"""Fixture that runs a test with both broadcast and shuffle joins."""

from __future__ import annotations

import pytest

from brewlake.llm import joins


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
