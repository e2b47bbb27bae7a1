"""Helpers for writing long column expressions without repeating sub-trees.

Spark expressions are trees: a value used three times is computed three
times, and an iterative formula whose steps each use the previous step
several times grows exponentially. ``let`` binds a value once to a lambda
variable, so later steps refer to it instead of copying it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``body(v)`` with ``v`` bound to ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def let_struct(body: Callable[[Column], Column], **fields: Column) -> Column:
    """Bind several values at once; ``body`` receives a struct of them."""
    return let(F.struct(*[v.alias(k) for k, v in fields.items()]), body)
