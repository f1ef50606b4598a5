"""Reuse of built Column expressions.

Column expressions are immutable, so one built from plain arguments (column
names, numbers, rule tuples) can be shared by every query that needs it; this
saves rebuilding large rule and geometry expressions through the JVM bridge.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import TypeVar, cast

F_ = TypeVar("F_", bound=Callable)


def _hashable(v) -> bool:
    if isinstance(v, (str, int, float, bool, type(None))):
        return True
    if isinstance(v, tuple):
        return all(_hashable(x) for x in v)
    return False


def reuse_columns(fn: F_) -> F_:
    """Cache `fn`'s Column result when every argument is a plain value."""
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        if all(_hashable(a) for a in args) and all(_hashable(v) for v in kwargs.values()):
            key = (args, tuple(sorted(kwargs.items())))
            if key not in cache:
                cache[key] = fn(*args, **kwargs)
            return cache[key]
        return fn(*args, **kwargs)

    return cast(F_, wrapper)
