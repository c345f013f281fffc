"""What a Python worker keeps from task to task: the large helper of one job at a time.

Spark reuses its Python workers, so whatever a job leaves in them takes memory from the jobs
after it.  Helpers that fill up while they work, like an encoder with its known words, are
kept here and given up as soon as the worker serves another job that needs much memory.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_kept: dict[Hashable, Any] = {}


def keep(key: Hashable, make: Callable[[], Any]) -> Any:
    """The helper named ``key``; it is made anew if the worker holds another one or none."""
    if key not in _kept:
        release()
        _kept[key] = make()
    return _kept[key]


def release() -> None:
    """Give up the kept helper, and the buffers that Arrow holds in reserve."""
    _kept.clear()
    pa.default_memory_pool().release_unused()
