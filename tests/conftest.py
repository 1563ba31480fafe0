"""Shared fixtures: one local session for the whole run."""

from __future__ import annotations

import pytest

from diamondlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="diamondlake-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
