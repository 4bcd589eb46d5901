"""From two team rows per game to one matrix row per game."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_features.functions.columns import holds, quoted
from matchup_features.operators.games import SIDE_BET_COLUMNS

# Columns that describe the game itself; they are carried once and never get a
# home_/away_ prefix. Every other team-row column becomes home_x and away_x.
IDENTITY_COLUMNS = (
    "game_id", "team", "opponent", "is_home", "season", "week", "gameday", "game_index", "home_team",
    "away_team", "home_score", "away_score", "home_win", "total_points", "spread_line", "total_line",
    "home_moneyline", "away_moneyline", "is_regular_season", "is_postseason", "home_elo_pre", "away_elo_pre",
    *SIDE_BET_COLUMNS,
)

# Team-row columns of which home-minus-away differences are taken. Rolling
# ones get one diff per diff window.
DIFF_ROLLING_BASES = ("points_for", "point_diff", "ats_margin", "covered_spread_rate")
DIFF_SCALARS = ("season_win_pct_to_date", "days_since_last_game", "games_played_season_to_date",
                "implied_prob_ml", "elo")
EFFICIENCY_DIFF_BASES = ("off_epa_per_play", "def_epa_per_play_allowed", "off_success_rate",
                         "def_success_rate_allowed")

# Team-row columns known before kickoff (besides rolling windows, which only
# see earlier games).
PREGAME_TEAM_COLUMNS = (
    "team_moneyline", "implied_prob_ml", "spread_from_team", "elo", "opponent_elo", "elo_diff",
    "days_since_last_game", "games_played_season_to_date", "is_short_week", "is_long_rest", "coming_off_bye",
    "season_win_pct_to_date",
)
PREGAME_GAME_COLUMNS = (
    "game_id", "season", "week", "gameday", "game_index", "home_team", "away_team", "spread_line",
    "total_line", "home_moneyline", "away_moneyline", "is_regular_season", "is_postseason",
    *SIDE_BET_COLUMNS,
)


def feature_columns(team_df: DataFrame, pool_cols: Sequence[str] = ()) -> list[str]:
    identity = set(IDENTITY_COLUMNS) | set(pool_cols)
    return sorted(c for c in team_df.columns if c not in identity)


def home_away_wide(team_df: DataFrame, base: DataFrame | None = None, pool_cols: Sequence[str] = ()) -> DataFrame:
    """Game rows with every team feature twice, as ``home_x`` and ``away_x`` (sorted names).

    Without ``base`` the game columns are taken from the team rows themselves,
    which carry them: one aggregate keyed by game (the game columns depend on
    ``game_id`` alone) reads the team rows once, instead of filtering them into
    two joins that would recompute the windows. With ``base`` (for team features
    built on a subset of games) base games are left-joined, so games without
    team rows keep null features.
    """
    features = feature_columns(team_df, pool_cols)
    identity = set(IDENTITY_COLUMNS) | set(pool_cols)
    # A game's two rows meet before they widen, so the exchange carries each feature once.
    team_df = team_df.repartition("game_id")
    # SQL text: a few hundred aggregates cost one JVM call each instead of several.
    aggs = [F.expr(f"first(CASE WHEN is_home THEN {quoted(c)} END, true) AS {quoted('home_' + c)}") for c in features]
    aggs += [F.expr(f"first(CASE WHEN NOT is_home THEN {quoted(c)} END, true) AS {quoted('away_' + c)}")
             for c in features]
    if base is None:
        game_cols = [c for c in team_df.columns if c in identity and c not in ("team", "opponent", "is_home")]
        # Not part of the key, so that a narrow selection drops them before the exchange.
        game = [F.expr(f"first({quoted(c)}) AS {quoted(c)}") for c in game_cols if c != "game_id"]
        return team_df.groupBy("game_id").agg(*game, *aggs).select(*game_cols, *_names(features))
    wide = team_df.groupBy("game_id").agg(*aggs)
    return base.join(wide, "game_id", "left").select(*base.columns, *_names(features))


def _names(features: Sequence[str]) -> list[str]:
    return [f"home_{c}" for c in features] + [f"away_{c}" for c in features]


def diff_columns(columns: Sequence[str], diff_windows: Sequence[int] = (3, 5), with_plays: bool = False) -> list[str]:
    """Names of the ``diff_*`` columns whose home and away inputs exist, in matrix order."""
    present = set(columns)
    names = [f"{b}_rolling_mean_{n}" for b in DIFF_ROLLING_BASES for n in diff_windows]
    names += list(DIFF_SCALARS)
    if with_plays:
        names += [f"{b}_rolling_mean_{n}" for b in EFFICIENCY_DIFF_BASES for n in diff_windows]
    return [n for n in names if f"home_{n}" in present and f"away_{n}" in present]


def matchup_diffs(wide: DataFrame, diff_windows: Sequence[int] = (3, 5), with_plays: bool = False) -> list:
    """``diff_x = home_x - away_x`` (null when either is null), as double columns."""
    return [
        (F.col(f"home_{n}") - F.col(f"away_{n}")).cast("double").alias(f"diff_{n}")
        for n in diff_columns(wide.columns, diff_windows, with_plays)
    ]


def play_coverage(wide: DataFrame) -> list:
    """Whether each side has play data (null read as false) and whether both do."""
    if "home_pbp_coverage_flag" not in wide.columns:
        return []
    home = F.coalesce(F.col("home_pbp_coverage_flag"), F.lit(False))
    away = F.coalesce(F.col("away_pbp_coverage_flag"), F.lit(False))
    return [home.alias("home_pbp_coverage"), away.alias("away_pbp_coverage"), (home & away).alias("both_teams_have_pbp")]


def model_targets(df: DataFrame) -> list:
    """Targets: home win, total points, and whether the total went over the line (a push or no line is 0)."""
    out = [F.col("home_win").alias("target_home_win"), F.col("total_points").alias("target_total_points")]
    if "total_line" in df.columns:
        out.append(holds(F.col("total_points") > F.col("total_line")).cast("int").alias("target_total_over"))
    return out


def finish_matrix(wide: DataFrame, diff_windows: Sequence[int] = (3, 5), with_plays: bool = False) -> DataFrame:
    """Adds coverage (with plays), diffs and targets to the wide game rows, in one projection."""
    coverage = play_coverage(wide) if with_plays else []
    return wide.select(*wide.columns, *coverage, *matchup_diffs(wide, diff_windows, with_plays), *model_targets(wide))


def is_pregame_column(name: str) -> bool:
    """True for matrix columns known before kickoff.

    Game identity and lines, the sides' pre-game team columns and rolling
    windows (which only see earlier games), and diffs of those. Same-game
    results, raw same-game efficiency, play coverage and the season z-scores
    (which see the whole season) are excluded.
    """
    if name in PREGAME_GAME_COLUMNS:
        return True
    for side in ("home_", "away_", "diff_"):
        if name.startswith(side):
            inner = name[len(side):]
            if "_z" in inner and ("_z_" in inner or inner.endswith("_z")):
                return False
            return inner in PREGAME_TEAM_COLUMNS or "_rolling_" in inner
    return name == "league"


def pregame_matrix(matrix: DataFrame) -> DataFrame:
    """The game matrix restricted to columns known before kickoff; labels are in the model targets, by game id."""
    return matrix.select(*[c for c in matrix.columns if is_pregame_column(c)])
