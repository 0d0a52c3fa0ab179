"""Evaluate an expensive expression once per row.

Catalyst pushes a filter below a projection by substituting the projected
expressions into the condition. For a JSON parse that means parsing each
record a second time inside the filter. Producing the parsed values through
a one-element ``inline`` (a generator) turns them into plain columns: filters
on them cannot move below the generator, so the parse runs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_once(df: DataFrame, keep: list[str], exprs: dict[str, Column]) -> DataFrame:
    """``df.select(*keep, *exprs)`` with each expression evaluated once per row."""
    packed = F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))
    return df.select(*keep, F.inline(packed))
