"""Chances of going over or under a line, taken from past errors, and bets settled at the bookmaker's odds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def error_shares(asked: DataFrame, errors: DataFrame) -> DataFrame:
    """``asked`` with ``errors``, ``p_over`` and ``p_under``: how many errors earlier seasons have, and which shares lie above and below ``margin``.

    ``asked`` has ``season`` and a non-null ``margin`` besides its own columns; ``errors`` has ``season`` and ``error``. Errors equal to
    the margin count for neither share; without earlier errors both are null. The errors of each season are set among the margins of
    every later one and sorted inside cells one point wide, so no task holds a season and no margin meets every error.
    """
    season, own = Window.partitionBy("_season"), F.struct(*asked.columns)
    asking = F.broadcast(asked.select(F.col("season").alias("_season")).distinct())  # one row for each year
    both = errors.join(asking, F.col("season") < F.col("_season")).select("_season", F.col("error").alias("_value"), F.lit(None).cast(asked.schema).alias("_own")) \
        .unionByName(asked.select(F.col("season").alias("_season"), F.col("margin").alias("_value"), own.alias("_own"))) \
        .withColumn("_cell", F.floor("_value"))
    is_error = F.col("_own").isNull()
    cells = both.groupBy("_season", "_cell").agg(F.count_if(is_error).alias("_n")) \
        .withColumn("_all", F.sum("_n").over(season)).withColumn("_lower", F.sum("_n").over(season.orderBy("_cell")) - F.col("_n")).drop("_n")
    cell = Window.partitionBy("_season", "_cell").orderBy("_value")
    placed = both.withColumn("_upto", F.count_if(is_error).over(cell)) \
        .withColumn("_equal", F.count_if(is_error).over(Window.partitionBy("_season", "_cell", "_value"))) \
        .where(~is_error).join(cells, ["_season", "_cell"])
    some = F.nullif(F.col("_all"), F.lit(0))
    return placed.select("_own.*", F.col("_all").alias("errors"), ((F.col("_all") - F.col("_lower") - F.col("_upto")) / some).alias("p_over"),
                         ((F.col("_lower") + F.col("_upto") - F.col("_equal")) / some).alias("p_under"))


def season_profits(games: DataFrame) -> DataFrame:
    """Bets, wins, profit and return per season and side, for bets of one unit that the forecasts expect to gain.

    ``games`` has ``season``, ``home_win``, ``total_points``, ``total_line``, the chances ``p_home_win``, ``p_over`` and ``p_under``, and American
    odds ``home_moneyline``, ``away_moneyline``, ``over_odds`` and ``under_odds``. A side is bet on if its chance times the gain exceeds
    the chance of the opposite side; never if one of them is null. A tie is won by ``away``; a total equal to its line returns the stake.
    """
    beyond = F.col("total_points") - F.col("total_line")
    home, over, under = F.col("p_home_win"), F.col("p_over"), F.col("p_under")
    sides = {"home": (home, 1 - home, "home_moneyline", F.col("home_win") == 1, F.lit(False)),
             "away": (1 - home, home, "away_moneyline", F.col("home_win") != 1, F.lit(False)),
             "over": (over, under, "over_odds", beyond > 0, beyond == 0), "under": (under, over, "under_odds", beyond < 0, beyond == 0)}
    rows = games.select("season", F.inline(F.array(*(
        F.struct(F.lit(side).alias("side"), chance.alias("chance"), against.alias("against"), F.col(odds).alias("odds"), won.alias("won"), back.alias("back"))
        for side, (chance, against, odds, won, back) in sides.items()))))
    gain = F.when(F.col("odds") < 0, -100 / F.col("odds")).otherwise(F.col("odds") / 100)
    placed = rows.withColumn("gain", gain).where("chance * gain > against and won is not null")
    return placed.groupBy("season", "side").agg(
        F.count(F.lit(1)).alias("bets"), F.count_if("won").alias("won"),
        F.sum(F.when(F.col("won"), F.col("gain")).when(F.col("back"), 0.0).otherwise(-1.0)).alias("profit")) \
        .withColumn("roi", F.col("profit") / F.col("bets"))
