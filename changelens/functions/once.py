"""Evaluate expensive columns once per row.

Catalyst pushes a filter below the projection that defines the columns it
tests, substituting their definitions. For a cheap column that is ideal;
for a parsed payload it means the parse runs again in every filter and
projection that uses it. Columns produced by a generator are not
substituted, so computing them with ``inline`` of a one-element array keeps
each parse to a single evaluation per row while later filters stay in the
same stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated exactly once per row."""
    generated = F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()])))
    return df.select("*", generated)
