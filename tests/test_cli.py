"""The command line finds jobs by name and rejects unknown ones."""

from __future__ import annotations

import pytest

from vitrine.__main__ import find_job
from vitrine.jobs import cycle, products


def test_find_job_by_name():
    assert find_job("active_customers") is products.active_customers
    assert find_job("daily_cycle") is cycle.daily_cycle


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("_private")
    with pytest.raises(SystemExit):
        find_job("Sources")
