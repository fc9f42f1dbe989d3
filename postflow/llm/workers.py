"""What the Python workers of several operators share."""

from __future__ import annotations

import gc
import sys
import types
from contextlib import contextmanager


def worker_store(name: str) -> dict:
    """A dictionary that lives as long as the Python worker, so that its tasks share what they computed."""
    return sys.modules.setdefault(f"_postflow_{name}", types.ModuleType(name)).__dict__


@contextmanager
def without_collection():
    """Pause Python's search for reference cycles, which would walk through all new objects again and again."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()
