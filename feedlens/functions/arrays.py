"""Array column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once.

    Spark does not share common subexpressions inside lambda functions, so an
    array used several times inside a ``transform`` would be recomputed at each
    use; passing it through a one-element ``transform`` computes it once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
