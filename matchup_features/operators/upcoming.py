"""Pre-game features of games that haven't been played.

An unplayed game is placed among the completed ones by the chronological key. It reads what they left
behind and leaves nothing itself: it changes no rating, and a team's history is counted in completed
games only, so that "the last three games" are never other games still to come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchup_features.config import FeatureConfig
from matchup_features.functions.columns import whole_days_between
from matchup_features.operators import games as G
from matchup_features.operators import matchups as M
from matchup_features.operators import teams as TM
from matchup_features.operators.ratings import elo_ratings

#: What is averaged over a team's last games, under the names that the game matrix uses.
FORM_SOURCES = {"points_for": "points_for", "points_against": "points_against", "point_diff": "point_diff", "ats_margin": "ats_margin", "covered_spread_rate": "covered_spread"}
#: Columns of an unplayed game that its features come from or stand beside.
GAME_COLUMNS = ("game_id", "season", "week", "gameday", "home_team", "away_team", "spread_line", "total_line", "home_moneyline", "away_moneyline")


def unplayed_games(games: DataFrame) -> DataFrame:
    """Games of ``games`` without both scores, from week 1 on."""
    return games.where("(home_score is null or away_score is null) and week >= 1")


def team_state(rows: DataFrame, windows: tuple[int, ...], min_games: int = 1) -> DataFrame:
    """Form, win rate, rest and games played of each unplayed game's team rows.

    ``rows`` are team rows in ``game_index`` order whose result columns are null in unplayed games. A row's place is the number of completed games
    before it, and frames are ranges of such places: an unplayed game stands at a place without taking it.
    """
    team = Window.partitionBy(*TM.TEAM_GROUP)
    place = F.coalesce(F.sum(F.col("played").cast("long")).over(team.orderBy("game_index").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.withColumn("games_played_season_to_date", place)
    order = team.orderBy("games_played_season_to_date")

    def last(column: str, n: int):
        frame = order.rangeBetween(-n, -1)
        return F.when(F.count(column).over(frame) >= min_games, F.avg(column).over(frame))

    state = {f"{name}_rolling_mean_{n}": last(source, n) for name, source in FORM_SOURCES.items() for n in windows if source in rows.columns}
    state["season_win_pct_to_date"] = F.avg("team_win").over(order.rangeBetween(Window.unboundedPreceding, -1))
    previous = F.max(F.when(F.col("played"), F.col("gameday"))).over(order.rangeBetween(-1, -1))
    return placed.select("*", *(c.alias(name) for name, c in state.items()), previous.alias("_previous_gameday")).where("not played") \
        .withColumn("days_since_last_game", whole_days_between("_previous_gameday", "gameday"))


def upcoming_features(games: DataFrame, base: DataFrame, config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Lines, Elo ratings and home-minus-away differences of each unplayed game of ``games``.

    Every feature is what the game matrix would hold if this one game were added to ``base``, the completed games, with any score:
    only completed games of its season before it count. A team without any has the Elo base and null form. Only team-seasons with an
    unplayed game are read, and rows with a null week or season give no row.
    """
    pools = [c for c in config.pool_cols if c in base.columns]
    columns = [*GAME_COLUMNS, *pools]
    results = ["home_score", "away_score", "home_win", "total_points"]
    coming = unplayed_games(games).select(*columns, *(F.lit(None).cast(base.schema[c].dataType).alias(c) for c in results), F.lit(False).alias("played"))
    seasons = coming.select("season").distinct()
    done = base.join(F.broadcast(seasons), "season", "left_semi").select(*columns, *results, F.lit(True).alias("played"))
    every = G.index_ranged(G.chronologically_ranged(done.unionAll(coming)))
    if config.use_elo:
        every = elo_ratings(every, config.elo_base, config.elo_k, config.elo_home_field_advantage, pools)
    rows = TM.team_games(every)
    asked = rows.where("not played").select(*TM.TEAM_GROUP).distinct()
    unknown = F.when(F.col("played"), F.col("covered_spread"))  # a comparison with a missing score would read as not covered
    state = team_state(rows.join(asked, list(TM.TEAM_GROUP), "left_semi").withColumn("covered_spread", unknown), config.diff_windows, config.min_games_for_rolling)
    features = [c for c in state.columns if "_rolling_mean_" in c or c in (*M.DIFF_SCALARS, "elo")]
    kept = [c for c in (*columns, "home_elo_pre", "away_elo_pre", "team", "is_home") if c in state.columns]
    wide = M.home_away_wide(state.select(*kept, *features), pool_cols=pools)
    return wide.select("*", *M.matchup_diffs(wide, config.diff_windows))
