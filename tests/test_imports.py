"""Every module imports without a running Spark session (no column built at import time)."""

from __future__ import annotations

import importlib
import pkgutil
import subprocess
import sys

import feedscope


def test_every_module_imports_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(feedscope.__path__, "feedscope.")]
    code = "import importlib\nfor n in %r:\n    importlib.import_module(n)\n" % names
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert all(importlib.util.find_spec(n) for n in names)
