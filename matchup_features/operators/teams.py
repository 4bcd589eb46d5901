"""The team view of each game and the team's history features going into it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_features.functions.columns import as_double_flag, implied_probability, whole_days_between
from matchup_features.operators.windows import (
    Feature,
    Lag,
    Position,
    PriorMean,
    Rolling,
    RollingSpec,
    history_features,
    hot_groups,
    specs_to_features,
)

TEAM_GROUP = ("team", "season")
TEAM_ORDER = ("game_index",)

# Columns the team view adds to every base-game column.
TEAM_VIEW_COLUMNS = (
    "team", "opponent", "is_home", "points_for", "points_against", "team_win", "team_moneyline",
)


def team_games(base_games: DataFrame) -> DataFrame:
    """Two rows per game, home then away, with the team view and market columns.

    Every base column is kept. ``team_win`` of the away row is ``1 - home_win``,
    so a tie counts as an away win. Elo columns, when present, become ``elo``,
    ``opponent_elo`` and ``elo_diff``. One ``inline`` over a two-element array
    produces both rows from a single scan of the games.
    """
    cols = base_games.columns
    has_elo = "home_elo_pre" in cols and "away_elo_pre" in cols
    has_moneyline = "home_moneyline" in cols and "away_moneyline" in cols

    def side(is_home: bool):
        own, other = ("home", "away") if is_home else ("away", "home")
        fields = [
            F.col(f"{own}_team").alias("team"),
            F.col(f"{other}_team").alias("opponent"),
            F.lit(is_home).alias("is_home"),
            F.col(f"{own}_score").alias("points_for"),
            F.col(f"{other}_score").alias("points_against"),
            (F.col("home_win") if is_home else F.lit(1) - F.col("home_win")).cast("int").alias("team_win"),
        ]
        if has_moneyline:
            fields.append(F.col(f"{own}_moneyline").alias("team_moneyline"))
        if has_elo:
            fields += [F.col(f"{own}_elo_pre").alias("elo"), F.col(f"{other}_elo_pre").alias("opponent_elo")]
        return F.struct(*fields)

    long = base_games.select(*cols, F.inline(F.array(side(True), side(False))))
    derived = [(F.col("points_for") - F.col("points_against")).alias("point_diff")]
    if has_moneyline:
        derived.append(implied_probability("team_moneyline").alias("implied_prob_ml"))
    if "spread_line" in cols:
        spread = F.when(F.col("is_home"), F.col("spread_line")).otherwise(-F.col("spread_line"))
        ats = F.col("points_for") - F.col("points_against") + spread
        derived += [
            spread.alias("spread_from_team"),
            ats.alias("ats_margin"),
            as_double_flag(ats > 0).alias("covered_spread"),
        ]
    if "total_line" in cols:
        derived.append((F.col("total_points") - F.col("total_line")).alias("total_vs_line"))
    if has_elo:
        derived.append((F.col("elo") - F.col("opponent_elo")).alias("elo_diff"))
    return long.select(*long.columns, *derived)


def _sides(games: DataFrame, pool_cols: Sequence[str] = ()) -> DataFrame:
    pool = [F.struct(*pool_cols).alias("pool")] if pool_cols else []
    same = (F.col("home_team") == F.col("away_team")).alias("same_sides")
    return games.select(F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("season"), *pool, same),
        F.struct(F.col("away_team").alias("team"), F.col("season"), *pool, same),
    )))


def hot_team_seasons(games: DataFrame, threshold: int) -> list[tuple]:
    """(team, season) pairs with more than ``threshold`` games, counted on the game table.

    Team rows are two per game, so counting sides of the (small, already
    materialised) game table finds the hot groups without computing the team
    rows and everything upstream of them.
    """
    return hot_groups(_sides(games).select(*TEAM_GROUP), TEAM_GROUP, threshold)


@dataclass(frozen=True)
class TeamSeasonProfile:
    """What the team-feature stage needs to know about the games, from one aggregate."""

    hot_keys: list[tuple]
    pools_closed: bool
    distinct_sides: bool


def team_season_profile_row(games: DataFrame, threshold: int, pool_cols: Sequence[str] = ()) -> DataFrame:
    """One row: the hot (team, season) keys, the most pools a team-season spans, and any same-side game.

    Only keys of groups above ``threshold`` are listed (at most ``rows / threshold``
    of them); the other answers are single numbers.
    """
    pools = [c for c in pool_cols if c in games.columns]
    sides = _sides(games, pools)
    per_group = sides.groupBy(*TEAM_GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_distinct("pool") if pools else F.lit(1)).alias("pools"),
        F.max(F.col("same_sides").cast("int")).alias("same"),
    )
    hot_key = F.when(F.col("n") > threshold, F.struct(*TEAM_GROUP))
    return per_group.agg(
        F.collect_list(hot_key).alias("hot"),
        F.coalesce(F.max("pools"), F.lit(1)).alias("pools"),
        F.coalesce(F.max("same"), F.lit(0)).alias("same"),
    )


def profile_from_row(row) -> TeamSeasonProfile:
    """The profile held by a row of :func:`team_season_profile_row`."""
    return TeamSeasonProfile(
        hot_keys=[tuple(k) for k in (row["hot"] or [])],
        pools_closed=row["pools"] <= 1,
        distinct_sides=row["same"] == 0,
    )


def team_season_profile(games: DataFrame, threshold: int, pool_cols: Sequence[str] = ()) -> TeamSeasonProfile:
    """Hot (team, season) groups, whether pools are closed, and whether sides differ, in one job."""
    return profile_from_row(team_season_profile_row(games, threshold, pool_cols).first())


def schedule_features() -> list[Feature]:
    """Rest and season-to-date features of a team row (see :func:`add_schedule_columns`)."""
    return [
        Lag("gameday", "_previous_gameday"),
        Position("games_played_season_to_date"),
        PriorMean("team_win", "season_win_pct_to_date"),
    ]


def add_schedule_columns(df: DataFrame) -> DataFrame:
    """Turns the previous game day into rest days and rest flags, then drops it.

    ``days_since_last_game`` is whole days elapsed, rounded down, null for the
    team's first game of the season. A null gap reads as no short week, no long
    rest and no bye; a bye (13+ days) is also a long rest (10+).
    """
    days = whole_days_between("_previous_gameday", "gameday")
    keep = [c for c in df.columns if c != "_previous_gameday"]
    return df.select(
        *keep,
        days.alias("days_since_last_game"),
        as_double_flag(days <= 4).alias("is_short_week"),
        as_double_flag(days >= 10).alias("is_long_rest"),
        as_double_flag(days >= 13).alias("coming_off_bye"),
    )


def form_specs(columns: Sequence[str], windows: Sequence[int], min_periods: int = 1) -> list[RollingSpec]:
    """Rolling form over the given windows, for the market columns that exist."""
    present = set(columns)
    w = tuple(windows)
    specs = [
        RollingSpec("points_for", w, ("mean", "sum"), min_periods),
        RollingSpec("points_against", w, ("mean", "sum"), min_periods),
        RollingSpec("point_diff", w, ("mean",), min_periods),
    ]
    if "ats_margin" in present:
        specs.append(RollingSpec("ats_margin", w, ("mean",), min_periods))
    if "total_vs_line" in present:
        specs.append(RollingSpec("total_vs_line", w, ("mean",), min_periods))
    specs.append(RollingSpec("team_win", w, ("mean",), min_periods, prefix="team_win_rate"))
    if "covered_spread" in present:
        specs.append(RollingSpec("covered_spread", w, ("mean",), min_periods, prefix="covered_spread_rate"))
    return specs


def form_feature_order(specs: Sequence[RollingSpec], windows: Sequence[int]) -> list[str]:
    """Output names ordered window by window, the order the form tables use."""
    names = []
    for n in windows:
        for spec in specs:
            for stat in spec.stats:
                names.append(f"{spec.prefix or spec.col}_rolling_{stat}_{n}")
    return names


def team_history(
    team_rows: DataFrame,
    rolling_specs: Sequence[RollingSpec],
    with_schedule: bool = True,
    hot_group_rows: int | None = None,
    hot_keys: Sequence[tuple] | None = None,
) -> DataFrame:
    """Rest, season-to-date and rolling features of team rows, in one window pass.

    Groups are (team, season) ordered by ``game_index``: seasons never mix, and
    two games on one day are still ordered.
    """
    features: list[Feature] = list(schedule_features()) if with_schedule else []
    features += specs_to_features(team_rows, rolling_specs) if rolling_specs else []
    out = history_features(team_rows, TEAM_GROUP, TEAM_ORDER, features, hot_group_rows, hot_keys)
    return add_schedule_columns(out) if with_schedule else out


__all__ = [
    "Rolling",
    "RollingSpec",
    "TEAM_GROUP",
    "TEAM_ORDER",
    "add_schedule_columns",
    "form_feature_order",
    "form_specs",
    "schedule_features",
    "team_games",
    "team_history",
]
