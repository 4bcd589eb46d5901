"""One frozen configuration for the whole feature pipeline."""

from __future__ import annotations

from dataclasses import dataclass, replace

DEFAULT_SEASONS: tuple[int, ...] = tuple(range(2010, 2024))


@dataclass(frozen=True)
class FeatureConfig:
    """Settings of the feed -> base games -> team features -> game matrix pipeline.

    The defaults reproduce the published feature definitions: markets kept,
    preseason dropped, postseason included, Elo on (base 1500, k 20, home
    advantage 55), rolling windows 3, 5 and 8 with ``min_periods`` 1, and play
    efficiency off.
    """

    seasons: tuple[int, ...] = DEFAULT_SEASONS
    include_markets: bool = True
    # Odds of the bets on the total and the spread, as further game columns.
    include_side_bets: bool = False
    drop_preseason: bool = True
    keep_game_type: bool = False
    include_postseason: bool = True
    rolling_windows: tuple[int, ...] = (3, 5, 8)
    diff_windows: tuple[int, ...] = (3, 5)
    min_games_for_rolling: int = 1
    use_elo: bool = True
    elo_base: float = 1500.0
    elo_k: float = 20.0
    elo_home_field_advantage: float = 55.0
    use_pbp_features: bool = False
    min_games_for_rolling_epa: int = 3
    normalize_epa_by_season: bool = False
    explosive_pass_yards: float = 15.0
    explosive_rush_yards: float = 10.0
    # Sets of teams that never meet, such as leagues. They bound the sequential
    # Elo fold and the per-week volume check; they never change a feature value.
    pool_cols: tuple[str, ...] = ("league",)
    # A team-season with more rows than this is processed in chunks, so one hot
    # team never lands in a single window task.
    hot_group_rows: int = 1_000_000
    validate: bool = True

    def with_(self, **changes) -> FeatureConfig:
        return replace(self, **changes)
