"""Table profiles: per-column summaries, flag value counts and chronological previews."""

from __future__ import annotations

from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchup_features.functions.columns import literal_rows, nan_to_null, quoted
from matchup_features.operators.ordering import positions, range_sorted

QUARTILES = (0.25, 0.5, 0.75)


def _long_values(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]) -> DataFrame:
    """One row per input row and column: the group keys, the column name and its value (null kept)."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), nan_to_null(F.col(c).cast("double")).alias("value")) for c in columns
    ])
    return df.select(*group_cols, F.inline(entries))


def _quantiles_of_ranged(present: DataFrame, keys: Sequence[str], quantiles: Sequence[float],
                         value_col: str) -> DataFrame:
    """Interpolated quantiles per group of a range-sorted, frozen table (see :func:`exact_quantiles`)."""
    keys = list(keys)
    positioned = positions(present, keys, "_pos")
    sizes = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    wanted = sizes.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(i).alias("_q"), (F.lit(q) * (F.col("_n") - 1)).alias("_h")) for i, q in enumerate(quantiles)
    ])))
    wanted = wanted.withColumns({"_lo": F.floor("_h").cast("long"), "_hi": F.ceil("_h").cast("long")})
    needed = wanted.select(*keys, F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_pos")).distinct()
    # Six rows per group: small for a handful of columns and seasons, but it grows
    # with the caller's groups, so adaptive execution picks the join from its
    # measured size instead of a fixed broadcast hint.
    picked = positioned.join(needed, [*keys, "_pos"], "left_semi")
    # At most two rows per quantile and group survive, so the join below is small.
    joined = wanted.join(picked.withColumnRenamed("_pos", "_p"), keys, "left")
    per_q = joined.groupBy(*keys, "_q", "_h", "_lo", "_hi").agg(
        F.max(F.when(F.col("_p") == F.col("_lo"), F.col(value_col))).alias("_vlo"),
        F.max(F.when(F.col("_p") == F.col("_hi"), F.col(value_col))).alias("_vhi"),
    )
    interpolated = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_h") - F.col("_lo"))
    return per_q.groupBy(*keys).agg(*[
        F.max(F.when(F.col("_q") == i, interpolated)).alias(f"p{round(q * 100)}") for i, q in enumerate(quantiles)
    ])


def exact_quantiles(values: DataFrame, keys: Sequence[str], quantiles: Sequence[float] = QUARTILES,
                    value_col: str = "value") -> DataFrame:
    """Linearly interpolated quantiles per group, exact and distributed.

    The value at fractional rank ``q * (n - 1)`` is interpolated between the two
    neighbouring order statistics. Ranks come from a range-partitioned sort
    (:func:`range_sorted`), so no group, however large, is buffered in one
    task; only the two needed rows per quantile and group are kept afterwards.
    Null values are ignored.
    """
    keys = list(keys)
    present = values.select(*keys, value_col).where(F.col(value_col).isNotNull())
    return _quantiles_of_ranged(range_sorted(present, keys, [value_col]), keys, quantiles, value_col)


def feature_summary(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Per (group, column): non-null count, mean, sample std, min, interpolated quartiles, max.

    The long table of values is range-sorted and frozen once; the moments, the
    quartiles and the list of (group, column) pairs all read that frozen table,
    so the input's plan runs for the freeze only.
    """
    group_cols = list(group_cols)
    keys = [*group_cols, "column"]
    ranged = range_sorted(_long_values(df, columns, group_cols), keys, ["value"])
    present = ranged.where(F.col("value").isNotNull())
    moments = present.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    quantiles = _quantiles_of_ranged(present, keys, QUARTILES, "value")
    if group_cols:
        all_keys = ranged.select(*keys).distinct()
    else:
        all_keys = literal_rows(df.sparkSession, [(c,) for c in columns],
                                T.StructType([T.StructField("column", T.StringType())]))
    out = all_keys.join(moments, keys, "left").join(quantiles, keys, "left")
    return out.select(
        *keys, F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "mean", "std", "min",
        "p25", "p50", "p75", "max",
    )


def approx_quartiles(df: DataFrame, value_col: str, group_cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quartiles per group, in one bounded-memory aggregate.

    ``percentile_approx`` keeps a sketch of fixed size per group, with rank error
    at most ``count / accuracy``.
    """
    value = nan_to_null(F.col(value_col))
    q = F.percentile_approx(value, list(QUARTILES), accuracy)
    agg = df.groupBy(*group_cols).agg(F.count(value).alias("count"), q.alias("_q"))
    return agg.select(*group_cols, "count", *[F.col("_q")[i].alias(f"p{round(p * 100)}") for i, p in enumerate(QUARTILES)])


def flag_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows and share of each value (``'true'``, ``'false'`` or null) of each flag column."""
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = df.select(F.inline(entries)).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    # The count table holds at most three rows per column.
    total = F.sum("rows").over(Window.partitionBy("column"))
    return counts.select("column", "value", "rows", (F.col("rows") / total).alias("share"))


def chosen_columns(present: Sequence[str], wanted: Sequence[str]) -> list[str]:
    """The columns of ``present`` that ``wanted`` names, each once and in that order.

    ``diff_*`` stands for all columns with that prefix, ``*epa*`` for all that contain the word; a pattern may match none, but a full
    name must exist.
    """
    if missing := [w for w in wanted if "*" not in w and w not in present]:
        raise ValueError(f"no such columns: {missing}")
    return list(dict.fromkeys(c for w in wanted for c in ([w] if "*" not in w else [p for p in present if fnmatchcase(p, w)])))


def first_rows(df: DataFrame, n: int, order_col: str, columns: Sequence[str]) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col`` (a distributed top-n, not a full sort), with :func:`chosen_columns`."""
    return df.orderBy(order_col).limit(n).select(*(quoted(c) for c in chosen_columns(df.columns, columns)))
