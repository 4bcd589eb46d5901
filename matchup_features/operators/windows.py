"""Trailing-window ("history") features over ordered groups, current row excluded.

A feature of a row may only look at earlier rows of its group, which is what
keeps a game's features free of its own result. Four kinds exist:

* :class:`Rolling` - mean, sum, sample std, min or max over the previous ``n``
  rows; null until ``min_periods`` non-null values are in the frame (a null
  takes a slot but does not count);
* :class:`Lag` - the previous row's value;
* :class:`Position` - how many earlier rows the group has;
* :class:`PriorMean` - mean over all earlier non-null values.

All features of one call share one window specification, so Spark plans one
exchange, one sort and one Window node for them.

Skew: a group larger than ``hot_group_rows`` (a touring team, say) is not
sent to one task. Its rows get exact positions by range partitioning
(:func:`matchup_features.operators.ordering.sorted_positions`), are cut into
chunks of ``hot_group_rows`` rows, and each chunk also receives copies of the
last few rows of the chunk before it, enough for the longest lookback. Running
means carry a per-chunk prefix. The result equals the single-window result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchup_features.functions.columns import literal_rows, quoted
from matchup_features.operators.ordering import sorted_positions

STATS = {
    "mean": F.avg,
    "sum": F.sum,
    "std": F.stddev_samp,
    "min": F.min,
    "max": F.max,
}


@dataclass(frozen=True)
class Rolling:
    col: str
    n: int
    stat: str = "mean"
    min_periods: int = 1
    name: str | None = None

    def output(self) -> str:
        return self.name or f"{self.col}_rolling_{self.stat}_{self.n}"

    @property
    def lookback(self) -> int:
        return self.n


@dataclass(frozen=True)
class Lag:
    col: str
    name: str

    def output(self) -> str:
        return self.name

    @property
    def lookback(self) -> int:
        return 1


@dataclass(frozen=True)
class Position:
    name: str

    def output(self) -> str:
        return self.name

    @property
    def lookback(self) -> int:
        return 0


@dataclass(frozen=True)
class PriorMean:
    col: str
    name: str

    def output(self) -> str:
        return self.name

    @property
    def lookback(self) -> int:
        return 0


Feature = Rolling | Lag | Position | PriorMean


@dataclass(frozen=True)
class RollingSpec:
    """Rolling statistics of one column over several windows.

    Output names are ``{prefix or col}_rolling_{stat}_{window}``.
    """

    col: str
    windows: tuple[int, ...]
    stats: tuple[str, ...] = ("mean",)
    min_periods: int = 1
    prefix: str | None = None

    def features(self) -> list[Rolling]:
        base = self.prefix or self.col
        return [
            Rolling(self.col, n, stat, self.min_periods, f"{base}_rolling_{stat}_{n}")
            for n in self.windows
            for stat in self.stats
        ]


def specs_to_features(df: DataFrame, specs: Sequence[RollingSpec]) -> list[Rolling]:
    """Validates rolling specs against ``df`` and expands them into features."""
    if not specs:
        raise ValueError("at least one rolling spec is required")
    features: list[Rolling] = []
    for spec in specs:
        if spec.col not in df.columns:
            raise ValueError(f"unknown column {spec.col!r}")
        if not spec.windows:
            raise ValueError(f"spec for {spec.col!r} has no windows")
        for stat in spec.stats:
            if stat not in STATS:
                raise ValueError(f"unknown statistic {stat!r}; expected one of {sorted(STATS)}")
        for n in spec.windows:
            if n < 1:
                raise ValueError("windows must be positive")
            if spec.min_periods > n:
                raise ValueError(f"min_periods {spec.min_periods} is larger than window {n}")
        features.extend(spec.features())
    return features


def _sort_exprs(order_cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_cols]


def _rolling_expr(f: Rolling, window) -> Column:
    frame = window.rowsBetween(-f.n, -1)
    c = F.col(f.col)
    value = STATS[f.stat](c).over(frame)
    if f.stat == "sum" and f.min_periods == 0:
        # An empty frame sums to 0 when no value is required.
        value = F.coalesce(value, F.lit(0))
    # Every statistic is already null below one non-null value (two for the
    # sample std), so only a stricter min_periods needs the extra count.
    if f.min_periods <= (2 if f.stat == "std" else 1):
        return value
    return F.when(F.count(c).over(frame) >= f.min_periods, value)


def _plain_exprs(features: Sequence[Feature], window) -> list[Column]:
    out = []
    for f in features:
        if isinstance(f, Rolling):
            e = _rolling_expr(f, window)
        elif isinstance(f, Lag):
            e = F.lag(F.col(f.col), 1).over(window)
        elif isinstance(f, Position):
            e = (F.row_number().over(window) - 1).cast("long")
        elif isinstance(f, PriorMean):
            e = F.avg(F.col(f.col)).over(window.rowsBetween(Window.unboundedPreceding, -1))
        else:
            raise TypeError(f"unknown feature {f!r}")
        out.append(e.alias(f.output()))
    return out


def _guard_null_keys(group_cols: Sequence[str], features: Sequence[Feature]) -> list[str]:
    keys_present = " AND ".join(f"{quoted(g)} IS NOT NULL" for g in group_cols)
    return [f"CASE WHEN {keys_present} THEN {quoted(f.output())} END AS {quoted(f.output())}" for f in features]


_SQL_STATS = {"mean": "avg", "sum": "sum", "std": "stddev_samp", "min": "min", "max": "max"}


def _rolling_sql(f: Rolling, spec: str) -> str:
    frame = f"({spec} ROWS BETWEEN {f.n} PRECEDING AND 1 PRECEDING)"
    c = quoted(f.col)
    value = f"{_SQL_STATS[f.stat]}({c}) OVER {frame}"
    if f.stat == "sum" and f.min_periods == 0:
        value = f"coalesce({value}, 0)"
    if f.min_periods <= (2 if f.stat == "std" else 1):
        return value
    return f"CASE WHEN count({c}) OVER {frame} >= {int(f.min_periods)} THEN {value} END"


def _plain_sql(features: Sequence[Feature], group_cols: Sequence[str], order_cols: Sequence[str]) -> list[str]:
    """The same expressions as :func:`_plain_exprs`, as SQL text.

    A projection of a few hundred window columns built from ``Column`` objects
    costs thousands of calls into the JVM while the plan is built; SQL text
    costs one. Catalyst parses both into the same expressions.
    """
    spec = (f"PARTITION BY {', '.join(quoted(g) for g in group_cols)} "
            f"ORDER BY {', '.join(quoted(c) + ' ASC NULLS LAST' for c in order_cols)}")
    out = []
    for f in features:
        if isinstance(f, Rolling):
            e = _rolling_sql(f, spec)
        elif isinstance(f, Lag):
            e = f"lag({quoted(f.col)}, 1) OVER ({spec})"
        elif isinstance(f, Position):
            e = f"CAST(row_number() OVER ({spec}) - 1 AS BIGINT)"
        elif isinstance(f, PriorMean):
            e = f"avg({quoted(f.col)}) OVER ({spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        else:
            raise TypeError(f"unknown feature {f!r}")
        out.append(f"{e} AS {quoted(f.output())}")
    return out


def _plain(df: DataFrame, group_cols, order_cols, features) -> DataFrame:
    if all(isinstance(c, str) for c in order_cols):
        return df.selectExpr(*[quoted(c) for c in df.columns], *_plain_sql(features, group_cols, order_cols))
    window = Window.partitionBy(*group_cols).orderBy(*_sort_exprs(order_cols))
    return df.select(*df.columns, *_plain_exprs(features, window))


def _chunked(df: DataFrame, group_cols, order_cols, features, chunk_rows: int) -> DataFrame:
    """History features of the rows of hot groups, computed chunk by chunk."""
    lookback = max([f.lookback for f in features] + [0])
    chunk_rows = max(chunk_rows, lookback)
    positioned = sorted_positions(df, group_cols, order_cols, "_pos")
    chunk = F.floor(F.col("_pos") / F.lit(chunk_rows)).cast("long")
    rows = positioned.withColumns({"_chunk": chunk, "_ctx": F.lit(False)})
    parts = [rows]
    if lookback > 0:
        tail = F.pmod(F.col("_pos"), F.lit(chunk_rows)) >= F.lit(chunk_rows - lookback)
        parts.append(rows.where(tail).withColumns({"_chunk": F.col("_chunk") + 1, "_ctx": F.lit(True)}))
    stacked = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    prior = [f for f in features if isinstance(f, PriorMean)]
    if prior:
        sums = rows.groupBy(*group_cols, "_chunk").agg(
            *[F.sum(F.col(f.col).cast("double")).alias(f"_s{i}") for i, f in enumerate(prior)],
            *[F.count(F.col(f.col)).alias(f"_c{i}") for i, f in enumerate(prior)],
        )
        before = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        prefix = sums.select(
            *[F.col(g).alias(f"_k{j}") for j, g in enumerate(group_cols)],
            F.col("_chunk").alias("_pchunk"),
            *[F.coalesce(F.sum(f"_s{i}").over(before), F.lit(0.0)).alias(f"_ps{i}") for i in range(len(prior))],
            *[F.coalesce(F.sum(f"_c{i}").over(before), F.lit(0)).alias(f"_pc{i}") for i in range(len(prior))],
        )
        cond = F.col("_chunk") == F.col("_pchunk")
        for j, g in enumerate(group_cols):
            cond = cond & F.col(g).eqNullSafe(F.col(f"_k{j}"))
        # One row per (hot group, chunk): at most rows / chunk_rows entries.
        stacked = stacked.join(F.broadcast(prefix), cond, "left")

    window = Window.partitionBy(*group_cols, "_chunk").orderBy("_pos")
    exprs = []
    for f in features:
        if isinstance(f, Rolling):
            e = _rolling_expr(f, window)
        elif isinstance(f, Lag):
            e = F.lag(F.col(f.col), 1).over(window)
        elif isinstance(f, Position):
            e = F.col("_pos")
        else:
            i = prior.index(f)
            own = F.when(~F.col("_ctx"), F.col(f.col).cast("double"))
            run = window.rowsBetween(Window.unboundedPreceding, -1)
            total = F.col(f"_ps{i}") + F.coalesce(F.sum(own).over(run), F.lit(0.0))
            count = F.col(f"_pc{i}") + F.count(own).over(run)
            e = F.when(count > 0, total / count)
        exprs.append(e.alias(f.output()))
    out = stacked.select(*df.columns, "_ctx", *exprs)
    return out.where(~F.col("_ctx")).select(*df.columns, *[f.output() for f in features])


def hot_groups(df: DataFrame, group_cols: Sequence[str], threshold: int) -> list[tuple]:
    """Keys of the groups with more than ``threshold`` rows.

    The list has at most ``rows / threshold`` entries, so collecting it is safe;
    the count itself combines map-side, so a hot key costs one partial row per task.
    """
    counts = df.groupBy(*group_cols).count().where(F.col("count") > threshold)
    return [tuple(r[g] for g in group_cols) for r in counts.collect()]


def history_features(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    features: Sequence[Feature],
    hot_group_rows: int | None = None,
    hot_keys: Sequence[tuple] | None = None,
) -> DataFrame:
    """``df`` plus one column per feature, each computed over earlier rows of the group.

    ``order_cols`` must order a group's rows totally (add tie-break columns);
    string columns sort ascending with nulls last. Rows with a null group key get
    null features. With ``hot_group_rows``, groups above that size are chunked
    (see the module docstring); the hot-group key list that decides it is at
    most ``rows / hot_group_rows`` long. Callers that know the hot keys from a
    cheaper table (see :func:`hot_groups`) pass them as ``hot_keys``; any key
    may be listed, as the chunked path gives the same result for every group.
    """
    group_cols = list(group_cols)
    if not group_cols:
        raise ValueError("at least one group column is required")
    if not features:
        raise ValueError("at least one feature is required")
    names = [f.output() for f in features]
    if len(set(names)) != len(names):
        raise ValueError("feature names must be unique")
    original = list(df.columns)
    df, features = _nan_as_missing(df, features)

    if hot_keys is not None:
        hot = [tuple(k) for k in hot_keys]
    elif hot_group_rows:
        hot = hot_groups(df, group_cols, hot_group_rows)
    else:
        hot = []
    if not hot:
        out = _plain(df, group_cols, order_cols, features)
    else:
        spark = df.sparkSession
        hot_keys = literal_rows(spark, hot, df.select(*group_cols).schema)
        renamed = hot_keys.select(*[F.col(g).alias(f"_h{j}") for j, g in enumerate(group_cols)])
        cond = None
        for j, g in enumerate(group_cols):
            term = F.col(g).eqNullSafe(F.col(f"_h{j}"))
            cond = term if cond is None else cond & term
        normal = df.join(F.broadcast(renamed), cond, "left_anti")
        heavy = df.join(F.broadcast(renamed), cond, "left_semi")
        out = _plain(normal, group_cols, order_cols, features).unionByName(
            _chunked(heavy, group_cols, order_cols, features, hot_group_rows or 1)
        )
    return out.selectExpr(*[quoted(c) for c in original], *_guard_null_keys(group_cols, features))


def _nan_as_missing(df: DataFrame, features: Sequence[Feature]) -> tuple[DataFrame, list[Feature]]:
    """Reads NaN in floating-point inputs as missing, through helper columns.

    Spark would otherwise average NaN into a result and count it towards
    ``min_periods``. The input columns themselves are returned unchanged.
    """
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    used = sorted({f.col for f in features if isinstance(f, (Rolling, PriorMean)) and f.col in floating})
    if not used:
        return df, list(features)
    helpers = {c: f"_nn_{c}" for c in used}
    df = df.selectExpr("*", *[f"nanvl({quoted(c)}, CAST(NULL AS DOUBLE)) AS {quoted(helpers[c])}" for c in used])
    swapped = [replace(f, col=helpers[f.col], name=f.output())
               if isinstance(f, (Rolling, PriorMean)) and f.col in helpers else f for f in features]
    return df, swapped


def rolling_features(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: str | Sequence[str | Column],
    specs: Sequence[RollingSpec],
    hot_group_rows: int | None = None,
    hot_keys: Sequence[tuple] | None = None,
) -> DataFrame:
    """Generic rolling statistics over the previous ``n`` rows of each group, current row excluded."""
    if isinstance(order_cols, str):
        order_cols = [order_cols]
    for c in order_cols:
        if isinstance(c, str) and c not in df.columns:
            raise ValueError(f"unknown order column {c!r}")
    for g in group_cols:
        if g not in df.columns:
            raise ValueError(f"unknown group column {g!r}")
    return history_features(df, group_cols, order_cols, specs_to_features(df, specs), hot_group_rows, hot_keys)
