"""Spark feature engine for head-to-head league games.

From raw schedule deliveries, play events and weekly team box scores it builds a
validated, chronologically indexed game table; per-team rest, season-to-date,
rolling-form, market and play-efficiency features; pre-game Elo ratings; and a
one-row-per-game matrix with ``home_*``, ``away_*``, ``diff_*`` and ``target_*``
columns, plus season splits and data-quality checks.

Every operator is a ``DataFrame -> DataFrame`` function; the composed jobs live in
:mod:`matchup_features.plans`.
"""

from matchup_features.config import FeatureConfig

__all__ = ["FeatureConfig"]
