"""Picking one whole row per key by an explicit total order.

``best_row`` is an aggregate, not a window: Spark combines partial results
before the shuffle, so a key holding a large share of the rows (a very
active account, say) never lands whole in one task. The order is encoded
as a struct compared field by field: for every ordering column a null flag
(nulls last) and the value, negated for descending numeric columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Order = Sequence[tuple[str, str]]  # (column, "asc" | "desc"), nulls last


def _sort_field(df: DataFrame, name: str, direction: str, i: int) -> list[Column]:
    c = F.col(name)
    dtype = df.schema[name].dataType
    if direction == "desc":
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            value = -F.unix_micros(c.cast("timestamp"))
        elif isinstance(dtype, T.DateType):
            value = -F.unix_date(c)
        elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            value = -c.cast("decimal(20,0)") if isinstance(dtype, T.LongType) else -c.cast("bigint")
        elif isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
            value = -c
        else:
            raise TypeError(f"descending order needs a numeric or time column, got {name}: {dtype}")
    else:
        value = c
    return [c.isNull().alias(f"__n{i}"), value.alias(f"__v{i}")]


def best_row(df: DataFrame, keys: Sequence[str], order: Order,
             carry: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first under ``order`` (nulls last).

    ``carry`` lists the columns to return besides the keys (all others by
    default). Rows tying on every ordering column and carried column are
    equal, so the choice is repeatable whatever the partitioning.
    """
    carry = [c for c in (carry or df.columns) if c not in keys]
    sort_fields: list[Column] = []
    for i, (name, direction) in enumerate(order):
        sort_fields += _sort_field(df, name, direction, i)
    payload = [F.col(c).alias(f"__p_{c}") for c in carry]
    best = F.min(F.struct(*sort_fields, *payload)).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"__best.__p_{c}").alias(c) for c in carry])


def order_columns(df: DataFrame, order: Order) -> list[Column]:
    """Sort expressions for ``orderBy`` with the same nulls-last rule."""
    out = []
    for name, direction in order:
        c = F.col(name)
        out.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last())
    return out
