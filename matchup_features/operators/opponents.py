"""Offense and defense ratings going into each game, adjusted for the opponents faced.

A play's EPA is taken as the season's mean plus a value of the offense plus one of the defense. The plays are first
summed per game and pair of teams, which is all that the least-squares fit needs. Teams of different leagues don't meet, so
each league's season is fitted by itself, week after week, each week starting from the last one's ratings.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchup_features.operators.ratings import pools_are_closed
from matchup_features.session import freeze

RATINGS_DDL = "season int, after_week int, team string, adj_off_epa double, adj_def_epa_allowed double"


def fitted_ratings(offense: np.ndarray, defense: np.ndarray, plays: np.ndarray, epa: np.ndarray, teams: int, penalty: float,
                   start: np.ndarray | None = None) -> np.ndarray:
    """Offense values, then defense values, of ``teams`` teams that minimise the squared error plus ``penalty`` times their squares.

    Each entry of the arrays is a meeting: the two teams' numbers, its plays, and their summed EPA above the mean. Conjugate gradients
    need only the meetings, never a table of all pairs of teams.
    """
    def both(to_offense: np.ndarray, to_defense: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(offense, to_offense, teams), np.bincount(defense, to_defense, teams)])

    def curve(x: np.ndarray) -> np.ndarray:
        met = plays * (x[offense] + x[teams + defense])
        return both(met, met) + penalty * x

    wanted, scale = both(epa, epa), both(plays, plays) + penalty
    x = np.zeros(2 * teams) if start is None else start.copy()
    left = wanted - curve(x)
    step = left / scale
    power, enough = left @ step, 1e-24 * max(wanted @ (wanted / scale), 1e-300)
    for _ in range(20 * teams + 100):
        if power <= enough:
            break
        bent = curve(step)
        length = power / (step @ bent)
        x, left = x + length * step, left - length * bent
        before, power = power, left @ (left / scale)
        step = left / scale + power / before * step
    return x


def opponent_adjusted(games: DataFrame, clean: DataFrame, penalty: float = 100.0, pool_cols: Sequence[str] = ("league",)) -> DataFrame:
    """Two rows per game: ``plays_before``, ``adj_off_epa`` and ``adj_def_epa_allowed`` of each side, from earlier weeks of its season.

    ``games`` are the base games and ``clean`` their cleaned plays. ``plays_before`` counts the plays of all teams in earlier weeks. A
    rating is null for a team without such plays on that side of the ball; a high defense value is a weak defense. A game without
    a week counts nowhere and has no ratings. If a team plays in two pools of ``pool_cols`` in a season, the pools are ignored.
    """
    met = clean.groupBy("season", "game_id", "posteam", "defteam").agg(F.count(F.lit(1)).alias("plays"), F.sum("epa").alias("epa"))
    pools = [c for c in pool_cols if c in games.columns]
    met = freeze(met.join(games.where("week is not null").select("season", "game_id", "week", *pools), ["season", "game_id"]))
    if not pools_are_closed(met.withColumnsRenamed({"posteam": "home_team", "defteam": "away_team"}), pools):
        pools = []

    # One row for each week with plays: how many plays there are up to it and their mean.
    upto = Window.partitionBy("season").orderBy("week")
    weeks = freeze(met.groupBy("season", "week").agg(F.sum("plays").alias("plays"), F.sum("epa").alias("epa"))
                   .select("season", "week", F.sum("plays").over(upto).alias("plays"), (F.sum("epa").over(upto) / F.sum("plays").over(upto)).alias("mean")))
    means: dict[int, list[tuple[int, float]]] = {}
    for r in weeks.orderBy("season", "week").collect():
        means.setdefault(r["season"], []).append((r["week"], r["mean"]))

    def rate(own: pd.DataFrame) -> pd.DataFrame:
        season = int(own["season"].iloc[0])
        own = own.sort_values(["week", "posteam", "defteam", "game_id"])
        numbers, names = pd.factorize(pd.concat([own["posteam"], own["defteam"]]), sort=True)
        offense, defense = numbers[:len(own)], numbers[len(own):]
        week, plays, epa = own["week"].to_numpy(), own["plays"].to_numpy(dtype=float), own["epa"].to_numpy()
        found, x = [], None
        for last, mean in means[season]:
            n = int(np.searchsorted(week, last, side="right"))
            if n:
                x = fitted_ratings(offense[:n], defense[:n], plays[:n], epa[:n] - mean * plays[:n], len(names), penalty, x)
                attacked, defended = (np.bincount(side[:n], minlength=len(names)) > 0 for side in (offense, defense))
                found.append(pd.DataFrame({"season": season, "after_week": last, "team": names, "adj_off_epa": np.where(attacked, x[:len(names)], np.nan),
                                           "adj_def_epa_allowed": np.where(defended, x[len(names):], np.nan)}))
        rated = pd.concat(found).astype({"adj_off_epa": object, "adj_def_epa_allowed": object})
        return rated.where(rated.notna(), None)

    ratings = met.groupBy("season", *pools).applyInPandas(rate, RATINGS_DDL)
    # Each game reads the last week with plays before its own.
    dated = games.select("season", "week").distinct().join(weeks.withColumnRenamed("week", "after_week"), "season") \
        .where("after_week < week").groupBy("season", "week").agg(F.max("after_week").alias("after_week"), F.max("plays").alias("plays_before"))
    sides = games.select("game_id", "season", "week", F.inline(F.array(
        F.struct(F.lit(True).alias("is_home"), F.col("home_team").alias("team")), F.struct(F.lit(False).alias("is_home"), F.col("away_team").alias("team")))))
    return sides.join(dated, ["season", "week"], "left").join(ratings, ["season", "after_week", "team"], "left").select(
        "game_id", "is_home", "season", "week", "team", F.coalesce("plays_before", F.lit(0)).cast("long").alias("plays_before"),
        "adj_off_epa", "adj_def_epa_allowed")
