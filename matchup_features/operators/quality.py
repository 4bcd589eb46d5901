"""Data-quality and leakage checks as jobs returning ``(check, column, violations, passed)``.

Row rules over one table share a single aggregate pass; a report is small
(one row per rule and column), so raising on it only collects that report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchup_features.functions.columns import holds, literal_rows
from matchup_features.operators.games import CHRONOLOGICAL_KEY, REQUIRED_GAME_COLUMNS

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType(), False),
        T.StructField("column", T.StringType(), False),
        T.StructField("violations", T.LongType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)

CRITICAL_COLUMNS = ("game_id", "season", "week", "gameday", "home_team", "away_team")

# Plausible ranges of the betting lines.
MAX_ABS_SPREAD = 35.0
TOTAL_LINE_RANGE = (20.0, 80.0)
MAX_ABS_MONEYLINE = 3000.0
MAX_GAMES_PER_WEEK = 20
WEEK_RANGE = (0, 22)

DEFAULT_AS_OF = dt.datetime(2024, 1, 20)


class DataQualityError(ValueError):
    """Raised when a check that must pass does not."""


def _report_from_counts(df: DataFrame, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """One aggregate pass counting every rule, unpivoted into report rows."""
    if not rules:
        return literal_rows(df.sparkSession, [], REPORT_SCHEMA)
    counts = df.agg(*[F.count_if(violation).alias(f"_v{i}") for i, (_, _, violation) in enumerate(rules)])
    entries = F.array(*[
        F.struct(F.lit(check).alias("check"), F.lit(column).alias("column"),
                 F.coalesce(F.col(f"_v{i}"), F.lit(0)).cast("long").alias("violations"))
        for i, (check, column, _) in enumerate(rules)
    ])
    rows = counts.select(F.inline(entries))
    return rows.select("check", "column", "violations", (F.col("violations") == 0).alias("passed"))


def _static_report(spark: SparkSession, entries: Sequence[tuple[str, str, int]]) -> DataFrame:
    return literal_rows(spark, [(c, col, int(v), int(v) == 0) for c, col, v in entries], REPORT_SCHEMA)


def raise_on_failure(report: DataFrame, what: str = "data quality") -> DataFrame:
    """Raises :class:`DataQualityError` listing failed checks; returns the report otherwise."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        detail = ", ".join(f"{r['check']}({r['column']})={r['violations']}" for r in failed)
        raise DataQualityError(f"{what} checks failed: {detail}")
    return report


def check_schema(games: DataFrame) -> DataFrame:
    """Non-empty table, the required schedule columns, and a datetime ``gameday``."""
    spark = games.sparkSession
    present = set(games.columns)
    static = [("required_column", c, 0 if c in present else 1) for c in REQUIRED_GAME_COLUMNS]
    day_ok = "gameday" in present and isinstance(
        games.schema["gameday"].dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)
    )
    static.append(("gameday_type", "gameday", 0 if day_ok else 1))
    empty = games.limit(1).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("non_empty").alias("check"), F.lit("").alias("column"),
        F.when(F.col("n") == 0, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("violations"),
    ).select("check", "column", "violations", (F.col("violations") == 0).alias("passed"))
    return empty.unionByName(_static_report(spark, static))


def assert_base_columns(games: DataFrame) -> None:
    """Fails on a games table without the required columns or a datetime ``gameday`` (no job runs)."""
    missing = [c for c in REQUIRED_GAME_COLUMNS if c not in games.columns]
    if missing:
        raise DataQualityError(f"games lack required columns: {missing}")
    if not isinstance(games.schema["gameday"].dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        raise DataQualityError("gameday must be a date or timestamp")


def completed_games_summary(completed: DataFrame) -> DataFrame:
    """One row over the completed games: rows, rows of repeated game ids, regular or postseason rows."""
    flagged = F.col("is_regular_season") | F.col("is_postseason")
    per_game = completed.groupBy("game_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(flagged).alias("k"))
    return per_game.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("game_id").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("dup"),
        F.coalesce(F.sum("k"), F.lit(0)).alias("kept"),
    )


def raise_on_completed_summary(summary, require_flagged: bool = True) -> None:
    """Fails on a summary row of :func:`completed_games_summary` that no base table can come from."""
    if not summary["rows"]:
        raise DataQualityError("the games table has no completed game")
    if summary["dup"]:
        raise DataQualityError(f"completed games: {summary['dup']} rows share a repeated game_id")
    if require_flagged and not summary["kept"]:
        raise DataQualityError("no completed regular-season or postseason games remain")


def duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A one-row count of the rows whose non-null key occurs more than once (every such row counts)."""
    keyed = df
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    per_key = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("rows"))


def check_duplicates(df: DataFrame, keys: Sequence[str] = ("game_id",), raise_error: bool = False) -> DataFrame:
    """Counts rows whose key repeats, without removing any."""
    counts = duplicate_key_rows(df, list(keys))
    report = counts.select(
        F.lit("duplicate_key").alias("check"), F.lit(",".join(keys)).alias("column"),
        F.col("rows").alias("violations"), (F.col("rows") == 0).alias("passed"),
    )
    return raise_on_failure(report, "duplicate") if raise_error else report


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    rows = duplicate_key_rows(df, keys).first()["rows"]
    if rows:
        raise DataQualityError(f"{what}: {rows} rows share a repeated key {list(keys)}")


def null_rules(df: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS) -> list[tuple[str, str, Column]]:
    return [("not_null", c, F.col(c).isNull()) for c in columns if c in df.columns]


def week_rules(df: DataFrame) -> list[tuple[str, str, Column]]:
    lo, hi = WEEK_RANGE
    return [("week_range", "week", ~holds(F.col("week").between(lo, hi)))] if "week" in df.columns else []


def score_rules(df: DataFrame) -> list[tuple[str, str, Column]]:
    rules = []
    for c in ("home_score", "away_score"):
        if c in df.columns:
            x = F.col(c)
            rules.append(("non_negative", c, ~holds(x >= 0)))
            rules.append(("integer", c, holds((x - F.floor(x)) >= 1e-6)))
    return rules


def target_rules(df: DataFrame) -> list[tuple[str, str, Column]]:
    h, a = F.col("home_score"), F.col("away_score")
    played = h.isNotNull() & a.isNotNull()
    rules = []
    if "result" in df.columns:
        rules.append(("consistent", "result", ~F.col("result").eqNullSafe(h - a)))
    if "home_win" in df.columns:
        rules.append(("consistent", "home_win", ~F.col("home_win").eqNullSafe(F.when(played, (h > a).cast("int")))))
    if "total_points" in df.columns:
        rules.append(("consistent", "total_points",
                      ~F.col("total_points").eqNullSafe(F.when(played, (h + a).cast("int")))))
    return rules


def market_rules(df: DataFrame) -> list[tuple[str, str, Column]]:
    rules = []
    if "spread_line" in df.columns:
        rules.append(("range", "spread_line", holds(F.abs(F.col("spread_line")) >= MAX_ABS_SPREAD)))
    if "total_line" in df.columns:
        lo, hi = TOTAL_LINE_RANGE
        rules.append(("range", "total_line", holds(~F.col("total_line").between(lo, hi))))
    for c in ("home_moneyline", "away_moneyline"):
        if c in df.columns:
            rules.append(("range", c, ~holds(F.abs(F.col(c)) <= MAX_ABS_MONEYLINE)))
    return rules


def future_rules(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> list[tuple[str, str, Column]]:
    completed = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    limit = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return [("future_result", "gameday", completed & ~holds(F.col("gameday") <= limit))]


def check_nulls(df: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    return _report_from_counts(df, null_rules(df, columns))


def check_week_range(games: DataFrame) -> DataFrame:
    return _report_from_counts(games, week_rules(games))


def check_scores(games: DataFrame) -> DataFrame:
    return _report_from_counts(games, score_rules(games))


def check_targets(games: DataFrame) -> DataFrame:
    return _report_from_counts(games, target_rules(games))


def check_markets(games: DataFrame) -> DataFrame:
    return _report_from_counts(games, market_rules(games))


def check_future_results(games: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _report_from_counts(games, future_rules(games, as_of))


def data_quality_report(games: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, raise_error: bool = False) -> DataFrame:
    """Every row-level game check in one aggregate pass."""
    rules = (null_rules(games) + week_rules(games) + score_rules(games) + target_rules(games)
             + market_rules(games) + future_rules(games, as_of))
    report = _report_from_counts(games, rules)
    return raise_on_failure(report) if raise_error else report


def check_games_per_week(games: DataFrame, pool_cols: Sequence[str] = ("league",),
                         limit: int = MAX_GAMES_PER_WEEK) -> DataFrame:
    """(pool, season, week) groups with more than ``limit`` games; a null week is its own group."""
    keys = [c for c in pool_cols if c in games.columns] + ["season", "week"]
    return games.groupBy(*keys).agg(F.count(F.lit(1)).alias("games")).where(F.col("games") > limit)


def _nulls_last_key(cols: Sequence[str]) -> Column:
    """A struct that sorts like ``cols`` ascending with nulls last."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    return F.struct(*parts)


def check_chronology(base: DataFrame, order_cols: Sequence[str] = CHRONOLOGICAL_KEY) -> DataFrame:
    """``game_index`` is exactly 0..N-1 and strictly follows the chronological key.

    ``gap_free`` counts N minus the distinct indexes in 0..N-1; ``sorted`` counts
    neighbours i, i+1 (joined on the index, so no global sort is needed) whose
    keys do not increase. N enters as a scalar subquery, so building the report
    runs no job.
    """
    idx = base.select(F.col("game_index").alias("i"), _nulls_last_key(order_cols).alias("k"))
    n = idx.agg(F.count(F.lit(1))).scalar()
    in_range = idx.where(F.col("i").between(0, n - 1)).agg(F.count_distinct("i").alias("d"))
    gap = in_range.select(F.lit("gap_free").alias("check"), F.lit("game_index").alias("column"),
                          (n - F.col("d")).cast("long").alias("violations"))
    nxt = idx.select((F.col("i") - 1).alias("i"), F.col("k").alias("k_next"))
    bad = idx.join(nxt, "i").agg(F.count_if(~(F.col("k") < F.col("k_next"))).cast("long").alias("violations"))
    ordered = bad.select(F.lit("sorted").alias("check"), F.lit("game_index").alias("column"), "violations")
    report = gap.unionByName(ordered)
    return report.select("check", "column", "violations", (F.col("violations") == 0).alias("passed"))


def check_split_leakage(splits: Mapping[str, DataFrame | None],
                        seasons: Mapping[str, Sequence[int]]) -> DataFrame:
    """Splits are non-empty, hold their seasons, share no game and follow each other in time.

    The splits are tagged and stacked; one aggregate summarises every split
    (rows, first and last day, seasons present) and one aggregate keyed by game
    counts the games each pair of splits shares.
    """
    names = [n for n in ("train", "validation", "test") if n in splits]
    present = {n: splits[n] for n in names if splits[n] is not None}
    if not present:
        raise ValueError("no split to check")
    spark = next(iter(present.values())).sparkSession
    tagged = None
    for n, df in present.items():
        part = df.select(F.lit(n).alias("_split"), "game_id", "season", "gameday")
        tagged = part if tagged is None else tagged.unionByName(part)
    summary = {r["_split"]: r for r in tagged.groupBy("_split").agg(
        F.count(F.lit(1)).alias("rows"), F.min("gameday").alias("first"), F.max("gameday").alias("last"),
        F.collect_set("season").alias("seasons")).collect()}
    entries: list[tuple[str, str, int]] = []
    for n in names:
        row = summary.get(n)
        rows = row["rows"] if row is not None else 0
        have = set(row["seasons"] or []) if row is not None else set()
        entries.append(("non_empty", n, 1 if rows == 0 else 0))
        entries.append(("seasons_present", n, sum(1 for s in seasons.get(n, []) if s not in have)))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:] if a in present and b in present]
    if pairs:
        member = {n: F.max((F.col("_split") == n).cast("int")) for n in present}
        per_game = tagged.groupBy("game_id").agg(*[member[n].alias(f"_in_{n}") for n in present])
        shared = per_game.agg(*[
            F.count_if((F.col(f"_in_{a}") == 1) & (F.col(f"_in_{b}") == 1)).alias(f"{a}-{b}") for a, b in pairs
        ]).first()
        entries += [("shared_games", f"{a}-{b}", shared[f"{a}-{b}"]) for a, b in pairs]
    for a, b in (("train", "validation"), ("validation", "test")):
        if a in present and b in present:
            last = summary[a]["last"] if a in summary else None
            first = summary[b]["first"] if b in summary else None
            late = last is not None and first is not None and last > first
            entries.append(("time_order", f"{a}-{b}", 1 if late else 0))
    return _static_report(spark, entries)


def check_feature_matrix(base: DataFrame, team_df: DataFrame, matrix: DataFrame) -> DataFrame:
    """Two team rows and one matrix row per base game, and the four column families."""
    spark = base.sparkSession
    ids = base.select("game_id")
    team_counts = team_df.groupBy("game_id").agg(F.count(F.lit(1)).alias("t"))
    matrix_counts = matrix.groupBy("game_id").agg(F.count(F.lit(1)).alias("m"))
    per_game = ids.join(team_counts, "game_id", "left").join(matrix_counts, "game_id", "left")
    counts = per_game.agg(
        F.count_if(~holds(F.col("t") == 2)).cast("long").alias("team_rows"),
        F.count_if(~holds(F.col("m") == 1)).cast("long").alias("matrix_rows"),
    )
    rows = counts.select(F.inline(F.array(
        F.struct(F.lit("team_rows").alias("check"), F.lit("game_id").alias("column"),
                 F.col("team_rows").alias("violations")),
        F.struct(F.lit("matrix_rows").alias("check"), F.lit("game_id").alias("column"),
                 F.col("matrix_rows").alias("violations")),
    )))
    families = [("family", p, 0 if any(c.startswith(p) for c in matrix.columns) else 1)
                for p in ("home_", "away_", "diff_", "target_")]
    out = rows.select("check", "column", "violations", (F.col("violations") == 0).alias("passed"))
    return out.unionByName(_static_report(spark, families))
