"""Column contracts: one ``select`` that renames, converts and orders columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.text import ascii_name


def conform(df: DataFrame, spec: Sequence[tuple[str, str | Column]]) -> DataFrame:
    """Publishes ``df`` under a contract: ``spec`` lists (output name, source
    column or expression) in output order. All renames happen at once, so a
    column may take a name another column is giving up."""
    return df.select([(F.col(src) if isinstance(src, str) else src).alias(name)
                      for name, src in spec])


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Drops ``name``; unlike ``DataFrame.drop`` an absent column is an error."""
    if name not in df.columns:
        raise ValueError(f"column {name!r} not found; columns are {df.columns}")
    return df.drop(name)


def ascii_columns(df: DataFrame) -> DataFrame:
    """Renames columns without their non-ASCII characters (``Município`` gives
    ``Municpio``); an empty or repeated result is refused."""
    names = [ascii_name(c) for c in df.columns]
    if any(not n for n in names):
        raise ValueError(f"a column name is empty without non-ASCII characters: {df.columns}")
    if len(set(n.lower() for n in names)) != len(names):
        raise ValueError(f"column names clash without non-ASCII characters: {names}")
    return df.toDF(*names)
