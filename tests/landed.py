"""The folders of test tables."""

from __future__ import annotations

import os


def data_root(sf: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1) or the odd-rows copy under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)
