"""Every subpackage imports on its own, in a fresh interpreter, in any order."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
PACKAGES = ["catalink", "catalink.sources", "catalink.functions", "catalink.operators", "catalink.plans", "catalink.streaming"]


@pytest.mark.parametrize("package", PACKAGES)
def test_imports_alone(package):
    code = f"import sys; sys.path.insert(0, {str(REPO)!r}); import {package}"
    subprocess.run([sys.executable, "-c", code], check=True, timeout=120)
