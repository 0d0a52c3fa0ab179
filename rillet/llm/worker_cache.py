"""One large object that a Python worker keeps from task to task."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object of this key, made when the worker does not have it.

    Workers outlive the jobs that they run, so the object of another key is let
    go first: tables of a finished job never lie beside those of the next.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]
