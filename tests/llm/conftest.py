"""Fixtures for the text operator tests."""

import pytest

from cohortweave.llm import staging
from tests.llm.corpus import get_physical_plan


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "4"})


@pytest.fixture
def staged_plans(monkeypatch, capsys):
    """Capture the physical plan of every intermediate table staged during a test."""
    plans, original_stage = [], staging.stage

    def stage_spy(df, label):
        plans.append(get_physical_plan(df, capsys))
        return original_stage(df, label)

    monkeypatch.setattr(staging, "stage", stage_spy)
    return plans


@pytest.fixture
def no_broadcasts(monkeypatch, configure):
    """Disable broadcast joins so that lookups use the salted shuffle join intended for large tables."""
    monkeypatch.setattr(staging, "MAX_BROADCAST_KEYS", 1)
    monkeypatch.setattr(staging, "ROWS_PER_SALT", 4)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
