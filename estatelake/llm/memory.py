"""Memory that the tasks of one Python worker share.

Spark keeps its Python workers between tasks, but a function that travels with
a job gets fresh globals in each.  What is costly to build or worth remembering
(an automaton, results for frequent words) is kept here instead.  It may vanish
at any time with its worker; callers build it anew then.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import Any


def remembered(key: str, build: Callable[[], Any]) -> Any:
    """What ``build`` returned when a task of this worker first asked for ``key``.
    One value is kept for each name before the key's last ``:``."""
    kept = vars(sys.modules.setdefault("task_memory", ModuleType("task_memory")))
    name = key.rpartition(":")[0]
    if name not in kept or kept[name][0] != key:
        kept[name] = key, build()
    return kept[name][1]
