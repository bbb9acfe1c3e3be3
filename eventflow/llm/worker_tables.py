"""Tables that a Python worker keeps from task to task.

Spark hands a worker on from one operator to the next.  A table that stays
spares later tasks of its operator the work of filling it, but during other
operators it only takes memory.  So a worker keeps the tables of one operator
at a time.
"""

from __future__ import annotations

from typing import Any

_KEPT: dict[str, dict[Any, Any]] = {}


def kept_by(operator: str) -> dict[Any, Any]:
    """What ``operator`` keeps in this worker; what others kept is let go."""
    for other in _KEPT.keys() - {operator}:
        del _KEPT[other]
    return _KEPT.setdefault(operator, {})
