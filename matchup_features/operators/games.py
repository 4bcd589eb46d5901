"""From schedule deliveries to the games table and the indexed base-games table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchup_features.config import DEFAULT_SEASONS
from matchup_features.functions.columns import game_type_flags, nan_to_null, week_rule_flags
from matchup_features.operators.ordering import positions, range_sorted

# Columns of one delivery that the game jobs carry, in feed order.
DELIVERY_COLUMNS = (
    "game_id", "season", "game_type", "week", "gameday", "away_team", "away_score", "home_team",
    "home_score", "result", "spread_line", "total_line", "home_moneyline", "away_moneyline", "league",
    "catalog_id", "updated_at",
)

# Betting-market columns of the games table.
MARKET_COLUMNS = ("spread_line", "total_line", "home_moneyline", "away_moneyline")

# Odds of the bets on the total and on the spread, which only wide matrices carry.
SIDE_BET_COLUMNS = ("over_odds", "under_odds", "home_spread_odds", "away_spread_odds")

# Order of the games table: ids, day, teams, scores, outcomes, the rest.
GAMES_ID_COLUMNS = ("game_id", "season", "week", "gameday")

# Sort key of the chronological game index.
CHRONOLOGICAL_KEY = ("gameday", "season", "week", "game_id")

REQUIRED_GAME_COLUMNS = (
    "game_id", "season", "week", "gameday", "home_team", "away_team", "home_score", "away_score",
)


def missing_columns(feed: DataFrame) -> list[str]:
    """Required columns that ``feed`` lacks; ``game_date`` can stand for ``gameday``."""
    present = set(feed.columns) | ({"gameday"} if "game_date" in feed.columns else set())
    return [c for c in REQUIRED_GAME_COLUMNS if c not in present]


def null_id_deliveries(feed: DataFrame) -> DataFrame:
    """Deliveries that cannot be attributed to a game (null ``game_id``), for quarantine."""
    return feed.where(F.col("game_id").isNull())


def latest_deliveries(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null ``game_id``: its delivery with the greatest ``updated_at``.

    ``max_by`` is an aggregate, so each task first reduces its own deliveries
    (map-side combine) and only one row per game and task crosses the shuffle.
    Deliveries with equal ``updated_at`` are copies, so ties are harmless.
    """
    columns = [c for c in (columns or feed.columns)]
    others = [c for c in columns if c != "game_id"]
    latest = (
        feed.where(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(F.max_by(F.struct(*others), F.col("updated_at")).alias("_latest"))
    )
    return latest.select("game_id", *[F.col(f"_latest.{c}").alias(c) for c in others])


def gameday_column(df: DataFrame):
    """``gameday`` (or ``game_date`` when it is absent) as a zone-less timestamp.

    Strings must be ``YYYY-MM-DD``; they become midnight of that day. A table
    without either column is an error.
    """
    source = "gameday" if "gameday" in df.columns else ("game_date" if "game_date" in df.columns else None)
    if source is None:
        raise ValueError("the games need a gameday or game_date column")
    dtype = df.schema[source].dataType
    c = F.col(source)
    if isinstance(dtype, T.StringType):
        return F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd"))
    return c.cast("timestamp_ntz")


def game_outcomes(home_score="home_score", away_score="away_score"):
    """(home_win, total_points): null when either score is missing (NaN included); a tie is not a home win."""
    h, a = nan_to_null(home_score), nan_to_null(away_score)
    played = h.isNotNull() & a.isNotNull()
    home_win = F.when(played, (h > a).cast("int"))
    total_points = F.when(played, (h + a).cast("int"))
    return home_win, total_points


def load_games(
    deliveries: DataFrame,
    seasons: Iterable[int] | None = None,
    include_markets: bool = True,
    keep_game_type: bool = False,
    include_side_bets: bool = False,
) -> DataFrame:
    """The games table of the listed seasons from the latest delivery of each game.

    The day is parsed, NaN becomes null in scores and lines, and ``home_win`` and
    ``total_points`` are added; unplayed, preseason and tied games are kept.
    """
    listed = list(DEFAULT_SEASONS if seasons is None else seasons)
    if not listed:
        raise ValueError("seasons must list at least one season")
    games = deliveries.where(F.col("season").isin(listed))
    present = set(games.columns)
    home_win, total_points = game_outcomes()
    out = [
        F.col("game_id"), F.col("season"), F.col("week"), gameday_column(games).alias("gameday"),
        F.col("home_team"), F.col("away_team"),
        nan_to_null("home_score").alias("home_score"), nan_to_null("away_score").alias("away_score"),
        home_win.alias("home_win"), total_points.alias("total_points"),
    ]
    if "result" in present:
        out.append(nan_to_null("result").alias("result"))
    if include_markets:
        out += [nan_to_null(c).alias(c) for c in MARKET_COLUMNS if c in present]
    if include_side_bets:
        out += [nan_to_null(c).alias(c) for c in SIDE_BET_COLUMNS if c in present]
    if "league" in present:
        out.append(F.col("league"))
    if keep_game_type and "game_type" in present:
        out.append(F.col("game_type"))
    return games.select(*out)


def season_flags(games: DataFrame, use_game_type: bool = False) -> DataFrame:
    """Adds ``is_regular_season`` and ``is_postseason``.

    By default from the week rule (postseason from week 19 since 2021, week 18
    before; a null week is neither). With ``use_game_type`` and a ``game_type``
    column, from the upper-cased season-type code instead. A table with neither
    a week nor a season column treats every game as regular season.
    """
    if use_game_type and "game_type" in games.columns:
        regular, post = game_type_flags("game_type")
    elif "week" in games.columns and "season" in games.columns:
        regular, post = week_rule_flags("week", "season")
    else:
        regular, post = F.lit(True), F.lit(False)
    return games.withColumns({"is_regular_season": regular, "is_postseason": post})


def completed_games(games: DataFrame) -> DataFrame:
    """Games with both scores."""
    return games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def drop_preseason(games: DataFrame) -> DataFrame:
    """Keeps regular-season and postseason games."""
    return games.where(F.col("is_regular_season") | F.col("is_postseason"))


def chronologically_ranged(games: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Games range-partitioned and sorted by the chronological key, frozen (see :func:`index_ranged`)."""
    return range_sorted(games, [], CHRONOLOGICAL_KEY, num_partitions)


def index_ranged(ranged: DataFrame) -> DataFrame:
    """Adds ``game_index``, 0..N-1, to games from :func:`chronologically_ranged`, possibly filtered since.

    Validation and filters can then run on the frozen games without computing
    the upstream plan again.
    """
    indexed = positions(ranged, [], "game_index")
    cols = list(ranged.columns)
    at = cols.index("gameday") + 1 if "gameday" in cols else len(cols)
    return indexed.select(*cols[:at], "game_index", *cols[at:])
