"""Row selection that keeps an expensive column computed once.

A plain ``where`` on a column computed by an expensive expression (a JSON parse)
is pushed by Catalyst below the projection that computes it: the expression is
copied into the filter and evaluated again for the output. ``keep_rows`` emits
each row through a generator instead (``inline`` of a one-element array filtered
by the condition), which the optimizer does not push predicates through, so the
expression is evaluated once per row.

A plain filter also travels through a repartition, so it would pull the parse in
front of one that was meant to spread it over more tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Callable[[Column], Column]) -> DataFrame:
    """Rows of ``df`` for which ``condition(row)`` is true; ``row`` is a struct of
    the columns, read as ``row["name"]``."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.inline(F.filter(F.array(row), condition)))
