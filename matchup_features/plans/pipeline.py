"""The composed pipeline: feed -> games -> base games -> team features -> game matrix.

Each stage is a plain function of DataFrames and one :class:`FeatureConfig`.
Only validation (and the freezing of the chronological index) runs Spark
actions; everything else stays lazy so Catalyst plans the whole chain at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_features.config import FeatureConfig
from matchup_features.operators import games as G
from matchup_features.operators import matchups as M
from matchup_features.operators import plays as P
from matchup_features.operators import teams as TM
from matchup_features.operators.quality import (
    DataQualityError, assert_base_columns, completed_games_summary, raise_on_completed_summary,
)
from matchup_features.operators.ratings import elo_ratings
from matchup_features.session import freeze
from matchup_features.sources.stages import saved


def games_table(feed: DataFrame, config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The games table: latest delivery per game, listed seasons, parsed and with outcomes.

    Only columns that the table needs are read and exchanged. A feed without a
    required column is an error.
    """
    if missing := G.missing_columns(feed):
        raise ValueError(f"the schedule feed lacks required columns: {missing}")
    wanted = {*G.REQUIRED_GAME_COLUMNS, "game_date", "result", "league"}
    wanted |= set(G.MARKET_COLUMNS if config.include_markets else ())
    wanted |= set(G.SIDE_BET_COLUMNS if config.include_side_bets else ())
    wanted |= {"game_type"} if config.keep_game_type else set()
    latest = G.latest_deliveries(feed, [c for c in feed.columns if c in wanted])
    return G.load_games(latest, config.seasons, config.include_markets, config.keep_game_type, config.include_side_bets)


@dataclass(frozen=True)
class PreparedBase:
    """Base games and what the team-feature stage needs to know about them."""

    table: DataFrame
    profile: TM.TeamSeasonProfile | None


def _one_action(summary: DataFrame, profile_row: DataFrame):
    """Collects two one-row aggregates in a single job, each packed into its own struct column."""
    v_type, p_type = summary.schema, profile_row.schema
    both = summary.select(F.struct(*summary.columns).alias("v"), F.lit(None).cast(p_type).alias("p")).unionByName(
        profile_row.select(F.lit(None).cast(v_type).alias("v"), F.struct(*profile_row.columns).alias("p")))
    rows = both.collect()
    return (next(r["v"] for r in rows if r["v"] is not None), next(r["p"] for r in rows if r["p"] is not None))


def prepare_base_games(games: DataFrame, config: FeatureConfig = FeatureConfig()) -> PreparedBase:
    """Validated, chronologically indexed completed games, with their team-season profile.

    Fails on missing required columns, a ``game_id`` repeated among completed
    games, or when no game survives the filters. The completed games are
    range-sorted and frozen first, so validation, the profile and the index all
    read that frozen table instead of recomputing the feed's plan, and the
    validation and the profile come back from one job.
    """
    if config.validate:
        assert_base_columns(games)
    completed = G.completed_games(games)
    flagged = G.season_flags(completed, use_game_type=config.keep_game_type)
    flagged = flagged.drop(*[c for c in ("game_type", "result") if c in flagged.columns])
    ranged = G.chronologically_ranged(flagged)
    kept = G.drop_preseason(ranged) if config.drop_preseason else ranged
    profile = None
    if config.validate:
        team_rows = kept if config.include_postseason else kept.where("is_regular_season")
        summary, row = _one_action(completed_games_summary(ranged),
                                   TM.team_season_profile_row(team_rows, config.hot_group_rows, config.pool_cols))
        raise_on_completed_summary(summary, require_flagged=config.drop_preseason)
        profile = TM.profile_from_row(row)
    return PreparedBase(G.index_ranged(kept), profile)


def base_games(games: DataFrame, config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Validated, chronologically indexed completed games of the regular season and postseason.

    See :func:`prepare_base_games`, which also returns the team-season profile.
    """
    return prepare_base_games(games, config).table


def team_features(
    base: DataFrame,
    config: FeatureConfig = FeatureConfig(),
    plays: DataFrame | None = None,
    efficiency: DataFrame | None = None,
    profile: TM.TeamSeasonProfile | None = None,
) -> DataFrame:
    """Two rows per base game with team view, market, Elo, rest, season-to-date and form features.

    With ``config.use_pbp_features`` and a ``plays`` table, per-game play
    efficiency is attached (and optionally season z-scored) before the rolling
    windows, which then also cover it. A precomputed ``efficiency`` table keyed
    by (season, game_id, team) may be given instead of plays; measures it lacks
    are simply left out of the features. ``profile`` is the team-season profile
    of the games used (from :func:`prepare_base_games`); without it one job
    computes it.
    """
    subset = base.where("is_regular_season") if not config.include_postseason else base
    # Hot keys, the side check and the play seasons read the materialised base
    # games, not the output of the Elo fold.
    if profile is None:
        profile = TM.team_season_profile(subset, config.hot_group_rows, config.pool_cols)
    if config.validate and config.use_pbp_features and not profile.distinct_sides:
        raise DataQualityError("a game lists the same team as home and away")
    games = subset
    if config.use_elo:
        games = elo_ratings(
            subset, config.elo_base, config.elo_k, config.elo_home_field_advantage, config.pool_cols,
            pools_closed=profile.pools_closed,
        )
    rows = TM.team_games(games)
    efficiency_cols: list[str] = []
    z_cols: list[str] = []
    if config.use_pbp_features:
        supplied = efficiency is not None
        if not supplied:
            if plays is None:
                raise ValueError("play efficiency features need a plays table or an efficiency table")
            efficiency = P.team_efficiency(
                P.plays_for_game_seasons(plays, subset), config.explosive_pass_yards, config.explosive_rush_yards
            )
        # Efficiency rows made here are unique by construction (one aggregate); team rows
        # are unique because game ids are (checked on the base) and sides differ.
        rows = P.attach_efficiency(rows, efficiency, validate=supplied)
        efficiency_cols = [c for c in P.ROLLING_EFFICIENCY_COLUMNS if c in rows.columns]
        if config.normalize_epa_by_season:
            # The season statistics and the rows are two branches over the same team
            # rows; frozen first, the plays are aggregated once instead of per branch.
            rows = P.season_zscore(freeze(rows))
            z_cols = [f"{c}_z" for c in P.ZSCORE_COLUMNS if c in rows.columns]
    else:
        rows = rows.withColumn("pbp_coverage_flag", F.lit(False))

    specs = TM.form_specs(rows.columns, config.rolling_windows, config.min_games_for_rolling)
    specs += [TM.RollingSpec(c, tuple(config.rolling_windows), ("mean",), config.min_games_for_rolling)
              for c in efficiency_cols + z_cols]
    out = TM.team_history(rows, specs, with_schedule=True, hot_group_rows=config.hot_group_rows, hot_keys=profile.hot_keys)
    if config.use_pbp_features:
        out = P.mask_early_epa(out, config.min_games_for_rolling_epa)
    return out


def game_features(team_df: DataFrame, base: DataFrame | None = None, config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """One row per game: identity columns, ``home_*``/``away_*`` features, diffs, coverage and targets."""
    wide = M.home_away_wide(team_df, base, pool_cols=config.pool_cols)
    return M.finish_matrix(wide, config.diff_windows, with_plays=config.use_pbp_features)


def feature_matrix(
    feed: DataFrame, config: FeatureConfig = FeatureConfig(), plays: DataFrame | None = None,
    stage_root: str | None = None,
) -> DataFrame:
    """The flagship job: raw schedule feed (and optionally plays) to the one-row-per-game matrix.

    With ``stage_root`` the games, base games, team features and the matrix are each
    saved below it, and every step reads the stage before it.
    """
    def stage(df: DataFrame, name: str) -> DataFrame:
        return saved(df, stage_root, name, config.seasons)

    prepared = prepare_base_games(stage(games_table(feed, config), "games"), config)
    base = stage(prepared.table, "base_games")
    teams = stage(team_features(base, config, plays, profile=prepared.profile), "team_features")
    return stage(game_features(teams, base if not config.include_postseason else None, config), "game_features")
