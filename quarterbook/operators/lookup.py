"""Lookups: left joins onto reference tables, matched on (normalised) keys.

No table is broadcast by hand: Spark's byte limit and adaptive execution choose each
join's strategy from the sizes that they see.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.text import fold


def left_lookup(df: DataFrame, dim: DataFrame, keys: Mapping[str, str],
                columns: Sequence[str] | None = None, prefix: str = "",
                null_safe: bool = False) -> DataFrame:
    """Adds ``columns`` of ``dim`` (all its non-key columns by default) to ``df``.

    ``keys`` maps a column of ``df`` to the column of ``dim`` it must equal. Every
    matching ``dim`` row gives an output row (repeated keys multiply rows, as
    the reports require); a row without a match keeps nulls. ``null_safe``
    matches null keys to each other.
    """
    wanted = list(columns) if columns is not None else [c for c in dim.columns if c not in keys.values()]
    left, right = df.alias("_l"), dim.alias("_r")
    conds = []
    for a, b in keys.items():
        la, rb = F.col(f"_l.`{a}`"), F.col(f"_r.`{b}`")
        conds.append(la.eqNullSafe(rb) if null_safe else la == rb)
    return left.join(right, conds, "left").select(
        "_l.*", *[F.col(f"_r.`{c}`").alias(prefix + c) for c in wanted]
    )


def official_names(municipalities: DataFrame) -> DataFrame:
    """Official municipalities keyed by folded name and state abbreviation.

    Columns: ``cod_municipio_gaia``, ``nome`` (the folded official name),
    ``sg_uf``, ``cod_uf``. Rows without a name are ignored.
    """
    return municipalities.where(F.col("no_municipio").isNotNull()).select(
        "cod_municipio_gaia", fold(F.col("no_municipio")).alias("nome"), "sg_uf", "cod_uf"
    )


def match_municipality(df: DataFrame, name_col: str, uf_col: str, official: DataFrame,
                       columns: Mapping[str, str]) -> DataFrame:
    """Adds official-municipality columns where ``df[name_col]`` (already
    normalised) equals the folded official name and ``df[uf_col]`` equals the
    state abbreviation exactly. ``columns`` maps official column to output name."""
    dim = official.select(
        F.col("nome").alias("_key_name"), F.col("sg_uf").alias("_key_uf"),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    return left_lookup(df, dim, {name_col: "_key_name", uf_col: "_key_uf"},
                       columns=list(columns.values()))
