"""Ordered collapse of child rows into their parent, and the reverse explode.

A parent row takes, column by column, the first non-null value of its child
rows in a given order, and joins child values into aligned, ordered lists that
keep repeats and nulls. Order is always an explicit column (such as the source
row number), never the physical row order, so results do not depend on
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_TOKEN = "nan"
LIST_SEPARATOR = "; "


def first_non_null(value: str | Column, *order: str | Column) -> Column:
    """Aggregate: the first non-null ``value`` in ``order``; ties go to the least value.

    ``min`` over a struct of (order..., value) compares the order first and the
    value last, and skips the nulls produced for null values. With plain column
    names the expression is handed to Spark as one SQL snippet.
    """
    if isinstance(value, str) and all(isinstance(o, str) for o in order):
        fields = ", ".join([f"`{o}` AS o{i}" for i, o in enumerate(order)] + [f"`{value}` AS v"])
        return F.expr(f"min(CASE WHEN `{value}` IS NOT NULL THEN struct({fields}) END).v")
    v = F.col(value) if isinstance(value, str) else value
    keys = [F.col(o) if isinstance(o, str) else o for o in order]
    fields = [k.alias(f"o{i}") for i, k in enumerate(keys)] + [v.alias("v")]
    return F.min(F.when(v.isNotNull(), F.struct(*fields)))["v"]


def ordered_items(order: Sequence[str], values: Sequence[str], name: str = "items") -> Column:
    """Aggregate: every child row as a struct, sorted by ``order`` then ``values``."""
    fields = [F.col(c).alias(c) for c in list(order) + [v for v in values if v not in order]]
    return F.array_sort(F.collect_list(F.struct(*fields))).alias(name)


def join_field(items: str | Column, field: str, separator: str = LIST_SEPARATOR,
               null_token: str = NULL_TOKEN) -> Column:
    """Joins one field of an item array into text; null items become
    ``null_token`` so parallel lists stay aligned, and a list that is only the
    token is null."""
    arr = F.col(items) if isinstance(items, str) else items
    text = F.array_join(F.transform(arr, lambda x: x[field].cast("string")), separator, null_token)
    return F.nullif(text, F.lit(null_token))


def field_list(items: str | Column, field: str) -> Column:
    """One field of an item array as an array, nulls kept in place."""
    arr = F.col(items) if isinstance(items, str) else items
    return F.transform(arr, lambda x: x[field])


def explode_aligned(df: DataFrame, lists: Sequence[str], keep: Sequence[str],
                    separator: str = LIST_SEPARATOR, null_token: str = NULL_TOKEN,
                    position: str = "position") -> DataFrame:
    """One row per list position of several joined-text lists, aligned by position.

    Each list is split on the exact separator; ``null_token`` items become null,
    a null list counts as one null item, and a shorter list gives null at the
    missing positions. Positions are 1-based.
    """
    from quarterbook.functions.text import split_list

    arrays = [F.coalesce(split_list(F.col(c), separator), F.array(F.lit(None).cast("string")))
              for c in lists]
    zipped = F.arrays_zip(*[a.alias(c) for a, c in zip(arrays, lists)])
    exploded = df.select(*keep, F.posexplode(zipped).alias("_pos", "_item"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias(position),
        *[F.nullif(F.col("_item")[c], F.lit(null_token)).alias(c) for c in lists],
    )
