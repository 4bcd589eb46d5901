"""Comparing two states of one table, row by row and column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def differs(one: Column, two: Column, kind: T.DataType, tolerance: float = 1e-6) -> Column:
    """Whether two values differ: null against a value, numbers by more than ``tolerance``, others if unequal. NaN counts as null."""
    if isinstance(kind, T.NumericType):
        one, two = (F.nanvl(c.cast("double"), F.lit(None).cast("double")) for c in (one, two))
        return F.coalesce(F.abs(one - two) > tolerance, one.isNull() != two.isNull())
    return ~one.eqNullSafe(two)


def changed_rows(old: DataFrame, new: DataFrame, key: str, ignored: Sequence[str] = ()) -> DataFrame:
    """``key``, ``old`` and ``new`` rows, and ``change`` of each row that isn't alike in both: added, removed or changed."""
    compared = [f for f in new.schema if f.name not in (key, *ignored)]
    pairs = old.select(key, F.struct(*old.columns).alias("old")).join(new.select(key, F.struct(*new.columns).alias("new")), key, "full")
    unlike = F.lit(False)
    for f in compared:
        unlike = unlike | differs(F.col("old")[f.name], F.col("new")[f.name], f.dataType)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(unlike, "changed")
    return pairs.withColumn("change", change).where("change is not null")


def column_differences(one: DataFrame, two: DataFrame, key: str) -> DataFrame:
    """``column`` and ``violations``: in how many rows of both tables each column but ``key`` differs, from one aggregate."""
    fields = [f for f in one.schema if f.name != key]
    first = one.select(key, *(F.col(f.name).alias(f"a{i}") for i, f in enumerate(fields)))
    second = two.select(key, *(F.col(f.name).alias(f"b{i}") for i, f in enumerate(fields)))
    counts = first.join(second, key).agg(*(F.count_if(differs(F.col(f"a{i}"), F.col(f"b{i}"), f.dataType)).alias(f"n{i}") for i, f in enumerate(fields)))
    return counts.select(F.inline(F.array(*(F.struct(F.lit(f.name).alias("column"), F.col(f"n{i}").alias("violations")) for i, f in enumerate(fields)))))
