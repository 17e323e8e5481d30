"""Every module imports without a Spark session (no columns built at import time)."""

import importlib
import pkgutil

import lossguard


def test_all_modules_import():
    names = [m.name for m in pkgutil.walk_packages(lossguard.__path__, "lossguard.")]
    for name in names:
        importlib.import_module(name)
    assert len(names) > 30
