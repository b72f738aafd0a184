"""The package must import from a zip (as shipped to executors), so every folder needs __init__.py."""

from __future__ import annotations

import os

import bazaar


def test_every_package_folder_has_init():
    root = os.path.dirname(bazaar.__file__)
    missing = [
        base for base, _dirs, files in os.walk(root)
        if "__pycache__" not in base and any(f.endswith(".py") for f in files) and "__init__.py" not in files
    ]
    assert missing == []
