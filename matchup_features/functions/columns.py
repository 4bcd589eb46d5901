"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen; none needs a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Season-type codes of the delivered ``game_type`` column.
REGULAR_SEASON_CODE = "REG"
POSTSEASON_CODES = ("POST", "WC", "DIV", "CON", "SB")

# From this season on the regular season has 18 weeks, so the postseason starts
# in week 19 instead of week 18.
LONG_SEASON_FROM = 2021


def quoted(name: str) -> str:
    """A column name as a SQL identifier, for projections written as SQL text."""
    return "`" + name.replace("`", "``") + "`"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def holds(predicate: Column) -> Column:
    """The predicate with unknown (null) read as false, as a comparison in pandas does."""
    return F.coalesce(predicate, F.lit(False))


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing; Spark would otherwise count it, average it and find it > 0."""
    c = as_col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def truthy_flag(c: str | Column) -> Column:
    """True when the numeric flag, truncated toward zero, is nonzero; null and NaN are false.

    ``0.5`` is therefore false, as integer truncation makes it.
    """
    return holds(F.abs(nan_to_null(c)) >= 1)


def implied_probability(odds: str | Column) -> Column:
    """Win probability implied by American odds, bookmaker margin included.

    ``-o / (-o + 100)`` for favourites, ``100 / (o + 100)`` otherwise; null stays
    null. Each division sits in its own branch, so -100 never divides by zero.
    """
    o = as_col(odds)
    return F.when(o < 0, -o / (-o + F.lit(100.0))).when(o.isNotNull(), F.lit(100.0) / (o + F.lit(100.0)))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, rounded down; null if either is null."""
    return F.timestamp_diff("DAY", as_col(start), as_col(end))


def as_double_flag(predicate: Column) -> Column:
    """1.0 when the predicate holds, 0.0 otherwise (null included)."""
    return holds(predicate).cast("double")


def postseason_week_threshold(season: str | Column) -> Column:
    return F.when(as_col(season) >= LONG_SEASON_FROM, F.lit(19)).otherwise(F.lit(18))


def week_rule_flags(week: str | Column = "week", season: str | Column = "season") -> tuple[Column, Column]:
    """(is_regular_season, is_postseason) from the week number; a null week gives both false."""
    w, s = as_col(week), as_col(season)
    threshold = postseason_week_threshold(s)
    is_post = holds(w >= threshold)
    is_regular = holds((w >= 1) & (w < threshold))
    return is_regular, is_post


def game_type_flags(game_type: str | Column = "game_type") -> tuple[Column, Column]:
    """(is_regular_season, is_postseason) from the upper-cased season-type code.

    Surrounding spaces are kept, so ``" REG"`` is neither.
    """
    t = F.upper(as_col(game_type))
    return holds(t == REGULAR_SEASON_CODE), holds(t.isin(*POSTSEASON_CODES))


def literal_rows(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """A small table of literal rows, built on the JVM side.

    ``createDataFrame`` on a Python list goes through a Python RDD, which starts
    Python workers just to unpickle a few rows; literals in an ``inline`` do not.
    """
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
